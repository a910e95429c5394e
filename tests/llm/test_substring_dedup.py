import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from pactmill.llm import parcels, prefix_free, queries, substring_dedup
from pactmill.llm.batches import counts_to_offsets
from pactmill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import documents, prose, read_stored_rows, sort_rows


def deduplicate_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's id, size, removed spans and retained bytes by indexing every window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for i in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[i : i + width], doc_id)
    results = []
    for doc_id, text in rows:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if doc_id is not None and first_doc_ids[text[i : i + width]] < doc_id:
                duplicate_mask[i : i + width] = b"x" * width
        retained = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        spans = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
        results.append((doc_id, len(text), spans, retained))
    return results


def assert_matches_brute_force(spark, rows: list[tuple], width: int) -> None:
    results = remove_duplicate_substrings(documents(spark, rows), width).collect()
    actual = [
        (doc_id, size, [*map(tuple, spans)], retained)
        for doc_id, size, spans, retained in results
    ]
    assert sort_rows(actual) == sort_rows(deduplicate_brute_force(rows, width))


@pytest.fixture
def tiny_buckets(spark, tiny_limits):
    """Force text chunking, hot-key handling of most shared triggers and multi-hop routing."""
    limits = {
        parcels.FAN_OUT: 4,
        substring_dedup.BLOCK_BYTES: 300,
        substring_dedup.TRIGGER_BUCKET_BYTES: 2_000,
        substring_dedup.BUCKET_PHRASES: 30,
    }
    for setting, value in limits.items():
        spark.conf.set(setting.key, value)
    yield
    for setting in limits:
        spark.conf.unset(setting.key)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("\0ab", max_size=80), min_size=1, max_size=4), st.integers(10, 24)
)
def test_prefix_free_suffix_order_matches_naive_sort(texts, depth):
    data = "".join(texts).encode()
    offsets = counts_to_offsets([len(text) for text in texts])
    contexts, _ = prefix_free.parse(np.frombuffer(data, np.uint8), offsets, depth)
    suffixes = prefix_free.sort_suffixes(contexts, depth)
    starts = contexts.start[suffixes.context] + suffixes.skip
    expected = sorted(
        t[i : i + depth] for t in texts for i in range(len(t) - depth + 1)
    )
    assert [data[i : i + depth].decode() for i in starts] == expected
    assert len(suffixes.runs) == len(set(expected))


def test_stored_documents_match_brute_force(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in deduplicate_brute_force(rows, 50)
    ]
    assert sort_rows(queries.repeated_passages(spark, corpus_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("limits", ["spark", "tiny_buckets"])
@pytest.mark.parametrize("width", [11, 50])
def test_texts_with_shared_passages_match_brute_force(spark, request, limits, width):
    request.getfixturevalue(limits)
    rng = random.Random(width)
    passages = [prose("hot", 30), prose("warm", 30), "ab" * 60, "\0" * 70, "é" * 40]

    def sample_fragment() -> str:
        return rng.choice(passages)[rng.randrange(30) :][: rng.randint(5, 120)]

    rows = [
        (rng.randrange(-20, 40), "".join(sample_fragment() for _ in range(n % 7)))
        for n in range(60)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_worker_crash_after_partial_output_does_not_change_result(spark, monkeypatch):
    original_pack, calls = parcels._pack, []

    def pack_or_crash(*args):
        if calls and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        calls.append(True)
        return original_pack(*args)

    monkeypatch.setattr(parcels, "_pack", pack_or_crash)
    monkeypatch.setattr(parcels, "_GATHERED_BYTES", 0)
    assert_matches_brute_force(
        spark, [(n, prose(n % 5, 30) + prose(n, 30)) for n in range(20)], 50
    )


def test_match_requires_full_window_within_one_document(spark):
    text = prose("edge", 40).encode().hex()
    rows = enumerate(
        [text[:80], text[80:160], text[55:105], text[:49] + "!", text[:50]], 1
    )
    modified_df = remove_duplicate_substrings(documents(spark, rows)).where(
        "size(spans) > 0"
    )
    assert [(row.doc_id, row.kept) for row in modified_df.collect()] == [(5, b"")]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_input_and_null_or_short_texts(spark, rows):
    assert_matches_brute_force(spark, rows, 50)
