import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pactmill.llm import qgram_filter, queries
from pactmill.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from pactmill.llm.qgram_filter import MatchRule, PassageIndex
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_stored_rows,
    table,
    sort_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
SHORT_MATCH_RULE = MatchRule(passage_chars=20, min_chars=6, edit_rate=0.2, gram_chars=3)


def fewest_edits(passage: str, text: str) -> int:
    """Return the passage's minimum edit distance to any substring, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *"abcé"]) + text[pos + rng.randint(0, 1) :]
    return text


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.sampled_from([5, 1 << 20]))
def test_qgram_filter_matches_full_alignment(seed, hit_batch_size):
    rng = random.Random(seed)

    def make_random_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abcé", k=rng.randint(min_length, max_length)))

    items = [make_random_text(6, 20) for _ in range(3)]
    variants = [apply_random_edits(rng, item, rng.randint(0, 6)) for item in items]
    texts = [
        make_random_text(0, 9) + variant + make_random_text(0, 9)
        for variant in variants
    ]
    expected = [
        (row_id, item_id, edits)
        for row_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := fewest_edits(item, text)) <= SHORT_MATCH_RULE.budget(len(item))
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(qgram_filter, "_HITS_AT_ONCE", hit_batch_size)
        index = PassageIndex([item.encode() for item in items], SHORT_MATCH_RULE)
        row_ids, item_ids, metrics = index.search([text.encode() for text in texts])
    assert list(zip(row_ids, item_ids, metrics["fewest_edits"])) == expected


def test_flags_stored_documents_containing_benchmark_items(spark, data_dir):
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, any(item in text for _, item in items))
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.benchmark_leaks(spark, data_dir).select(
        "doc_id", "contaminated"
    )
    assert sort_rows(result_df) == sort_rows(expected) and any(
        flag for _, flag in expected
    )


def test_finds_fuzzy_and_partial_leaks_in_every_block(spark):
    items = [(item_id, prose(f"item {item_id}", 45)) for item_id in range(4)]
    prefix = "😀 " + prose("before", 30) + " "
    texts = [
        items[0][1],
        items[1][1].upper().replace(" ", " ,\n"),
        apply_random_edits(random.Random(0), items[2][1], 12),
        items[3][1][50:180],
        items[3][1][:40],
    ]
    df = documents(
        spark, [(n, f"{prefix}{text} {prose(n, 30)}") for n, text in enumerate(texts)]
    )
    leaks = find_leaks(
        df, table(spark, items * 2, ITEMS_SCHEMA), block_bytes=700
    ).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (n, n) for n in range(4)
    ]
    exact = min(leaks)
    assert (exact.passages_found, exact.fewest_edits) == (exact.passages, 0)
    assert (exact.start, exact.end) == (
        len(prefix),
        len(prefix + items[0][1].rstrip(".")),
    )


@pytest.mark.parametrize("block_bytes", [10_000, 200])
def test_drops_and_reports_contaminated_edge_case_rows(spark, block_bytes):
    items = [
        (1, None),
        (2, ""),
        (3, "Two Words"),
        (None, prose("same id", 40)),
        (5, "a" * 200),
    ]
    benchmark_df = table(
        spark, [*items, (6, prose("long", 40_000)[-100:])], ITEMS_SCHEMA
    )
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    contaminated_rows = [(7, prose("same id", 40)), *EDGE_CASE_DOCUMENTS[-2:]]

    clean_df = drop_contaminated(df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == df.columns
    expected = [row for row in EDGE_CASE_DOCUMENTS if row not in contaminated_rows]
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(expected)
    report_df = contamination_report(df, benchmark_df).select("doc_id", "contaminated")
    assert sort_rows(report_df) == sort_rows(
        (key, key in dict(contaminated_rows)) for key, _ in EDGE_CASE_DOCUMENTS
    )


def test_empty_benchmark_or_corpus(spark):
    rows = [(1, prose(1, 40))]
    assert (
        drop_contaminated(
            documents(spark, rows), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert (
        contamination_report(
            documents(spark, []), table(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_rule_incompatible_with_qgram_lemma():
    with pytest.raises(ValueError):
        MatchRule(min_chars=4, gram_chars=8)
