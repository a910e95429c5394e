import pytest

from pactmill import settings
from pactmill.operators.clauses import match_rules
from tests.support.compare import collect_sorted_rows

TEXTS = [None, "", "aB", "b𝔸", "abc", "c", "É"]


@pytest.fixture(
    params=[settings.INLINE_RULES.default, 0], ids=["expression", "automaton"]
)
def either_matcher(spark, request):
    spark.conf.set(settings.INLINE_RULES.key, request.param)
    yield
    spark.conf.unset(settings.INLINE_RULES.key)


@pytest.mark.usefixtures("either_matcher")
@pytest.mark.parametrize(
    "phrases", [["ABC", "𝔸", "b", "B", "ab", "é"], ["bc", "", "a"], [""]]
)
def test_selects_lowest_matching_rule_id(spark, phrases):
    def get_expected_rule_id(text):
        normalized = (text or "").encode().lower()
        matches = [
            rule_id
            for rule_id, phrase in enumerate(phrases)
            if phrase.encode().lower() in normalized
        ]
        return min(matches) if matches and text is not None else None

    rules = [(rule_id, "any", phrase) for rule_id, phrase in enumerate(phrases)]
    matched_df = match_rules(
        spark.createDataFrame([(text,) for text in TEXTS], "content_text string"),
        spark.createDataFrame(
            rules, "rule_id bigint, clause_type string, phrase string"
        ),
    )
    assert dict(collect_sorted_rows(matched_df, "content_text", "rule_id")) == dict(
        zip(TEXTS, map(get_expected_rule_id, TEXTS))
    )
