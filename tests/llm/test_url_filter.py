import pytest

from pactmill.llm import queries
from pactmill.llm.page_labels import label_pages
from pactmill.llm.url_filter import ALLOW, BLOCK, Rule, TreeSettings, classify_urls
from tests.llm.support import run_reference_sql, prose, table, sort_rows
from tests.support.compare import assert_same_rows

LABELLED_PAGES_SCHEMA = "page_id bigint, url string, is_bad boolean"


def make_slug(seed: int) -> str:
    return prose(seed, 3).replace(" ", "-")


def make_section_pages(url_pattern: str, num_pages: int, bad: int) -> list[tuple]:
    return [
        (None, url_pattern.format(n=n, slug=make_slug(n)), n < bad)
        for n in range(num_pages)
    ]


def test_rule_verdicts_match_reference_sql(spark, corpus_dir):
    result = queries.url_verdicts(spark, corpus_dir)
    verdicts_df = result.selectExpr(
        *result.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(verdicts_df, run_reference_sql("url_rulings", corpus_dir))
    assert {row.verdict for row in result.collect()} == {ALLOW, BLOCK}


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_unlabelled_urls_are_classified_by_template(spark, request, limits):
    request.getfixturevalue(limits)
    pages = make_section_pages("http://a.test/tag/{slug}", 30, bad=29)
    pages += make_section_pages("http://b.test/tag/{slug}", 30, bad=1)
    for language in ("de", "en", "fr"):
        pages += make_section_pages(
            f"http://a.test/{language}/news/{{n}}.html", 40, bad=2
        )
        # Too few samples to classify per language, but enough once the languages are merged.
        pages += make_section_pages(f"http://a.test/{language}/promo/{{n}}", 4, bad=4)
    expected = {
        "http://a.test/tag/never-seen": (BLOCK, "/tag/*"),
        "http://b.test/tag/never-seen": (ALLOW, "/tag/*"),
        "http://a.test/en/news/999.html?x=1": (ALLOW, "/{de..fr}/news/{n}.html"),
        "http://a.test//fr/promo/999/": (BLOCK, "/{de..fr}/promo/{n}"),
        "http://a.test/about": (ALLOW, "/*"),
        "http://a.test/tag/kept": (ALLOW, "/tag/*"),
    }
    df = table(
        spark,
        pages + [(n, url, None) for n, url in enumerate(expected)],
        LABELLED_PAGES_SCHEMA,
    )
    result = classify_urls(df, [Rule(ALLOW, "a.test", "/tag/k")]).where(
        "page_id IS NOT NULL"
    )
    assert [(row.verdict, row.template) for row in sorted(result.collect())] == [
        *expected.values()
    ]


def test_classify_urls_handles_edge_cases(spark):
    deep_url = "http://deep.test" + "/9f8c2b1e47d34a6f" * 5_000
    rows = [
        (None, None, None),
        (1, "", True),
        (1, "", True),
        *[(2, deep_url, None)] * 5,
    ]
    tied_rules = [Rule(BLOCK, "test", "/9f8c2"), Rule(ALLOW, "deep.test", "/")]
    result = classify_urls(
        table(spark, rows, LABELLED_PAGES_SCHEMA), tied_rules, TreeSettings(max_depth=2)
    )
    assert sort_rows(
        result.select("page_id", "host", "rule", "verdict", "template")
    ) == [
        *[(1, "", None, ALLOW, "/")] * 2,
        *[(2, "deep.test", "test/9f8c2", BLOCK, "/{id}/{id}/**")] * 5,
        (None, "", None, ALLOW, "/"),
    ]


def test_classify_urls_handles_empty_input(spark):
    assert classify_urls(table(spark, [], LABELLED_PAGES_SCHEMA)).collect() == []


def test_pages_are_labelled_by_their_main_text(spark):
    contents = [
        f"<nav>{'$$$ ' * 300}</nav><p>{prose(1, 100)}",
        "<p>" + "WIN!!! " * 80,
        "Hi",
        None,
    ]
    rows = [(n, "", html) for n, html in enumerate(contents)]
    df = table(spark, rows, "page_id int, url string, html string")
    assert [row.is_bad for row in sorted(label_pages(df).collect())] == [
        False,
        True,
        None,
        None,
    ]
