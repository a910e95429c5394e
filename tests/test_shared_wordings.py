"""Check on synthetic clauses that the hash prefilter reduces shuffling without changing results."""

import pytest
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.operators import clauses
from pactmill.scale.ordering import drop_copies
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import make_df

# (text, paths) pairs, with one path per element containing the text.
WORDING_OCCURRENCES = [
    ("Page intentionally blank", "aaaaaaaaa"),
    ("Rent is due", "ab"),
    (" RENT \t is\ndue ", "c"),
    ("Sign here", "aaaab"),
    ("Bees are kept", "ab"),
    ("Ants are not", "ab"),
    ("Filed nowhere", ["a", None]),
    ("Émile pays", "a"),
    ("émile pays", "b"),
    (None, "ab"),
    (" ", "ab"),
]
EXPECTED_RANKING = [
    (1, "rent is due", 3, 3),
    (2, "sign here", 2, 5),
    (3, "ants are not", 2, 2),
    (4, "bees are kept", 2, 2),
]


@pytest.fixture
def elements(spark):
    rows = [
        {"path": path, "content_text": text}
        for text, paths in WORDING_OCCURRENCES
        for path in paths
    ]
    common_fields = {"element_type": "text", "confidence_score": 0.9}
    rows = [row | common_fields | {"element_id": i} for i, row in enumerate(rows)]
    duplicate_rows = [row for row in rows if row["content_text"] == "Bees are kept"]
    return make_df(spark, "contract_elements", rows + duplicate_rows)


def test_single_occurrence_texts_are_filtered_before_shuffle(elements, monkeypatch):
    shuffled_row_counts = []

    def count_and_deduplicate(rows, key):
        shuffled_row_counts.append(rows.count())
        return drop_copies(rows, key)

    monkeypatch.setattr(clauses, "drop_copies", count_and_deduplicate)
    assert (
        collect_sorted_rows(clauses.find_most_common_texts(elements))
        == EXPECTED_RANKING
    )
    # Two texts occur once, two are null and two are blank.
    assert shuffled_row_counts == [elements.count() - 6]


@pytest.mark.parametrize("tried", [1, 3, 4, 6])
def test_ranking_is_independent_of_initial_candidate_count(spark, elements, tried):
    spark.conf.set(settings.BROADCAST_ROWS.key, tried)
    try:
        for top_k in (1, 3, 100):
            assert (
                collect_sorted_rows(clauses.find_most_common_texts(elements, top_k))
                == EXPECTED_RANKING[:top_k]
            )
    finally:
        spark.conf.unset(settings.BROADCAST_ROWS.key)


def test_texts_with_colliding_hashes_are_counted_separately(elements, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda text: F.length(text) % 2)
    assert (
        collect_sorted_rows(clauses.find_most_common_texts(elements))
        == EXPECTED_RANKING
    )


@pytest.mark.usefixtures("tiny_limits")
def test_edge_cases_match_reference_when_candidates_exceed_broadcast_limit(
    spark, odd_dir
):
    edge_case_df = make_df(
        spark, "contract_elements", EDGE_CASE_ROWS["contract_elements"]
    )
    assert_same_rows(
        clauses.find_most_common_texts(edge_case_df),
        run_reference_sql("standard_wording", odd_dir),
    )
