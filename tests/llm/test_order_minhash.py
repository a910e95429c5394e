import random
import struct
from collections import Counter

import pytest
import xxhash

from pactmill.llm.order_minhash import (
    CHARACTER_PATTERN,
    fingerprint_documents,
    signature_similarity,
    order_minhash,
    signature_to_hex,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose, table


def compute_reference_sketches(
    text: str, num_sketches: int, size: int
) -> list[list[int]]:
    """Return each permutation's smallest occurrence-indexed 2-mer hashes, in text order."""
    words = ["", *text.split(), ""]
    occurrences = Counter()
    hashes = []
    for first, second in zip(words, words[1:]):
        kmer = xxhash.xxh64_intdigest(
            second.encode(), xxhash.xxh64_intdigest(first.encode(), 42)
        )
        occurrences[kmer] += 1
        seed = xxhash.xxh64_intdigest(struct.pack("<q", kmer % 2**32), 42)
        hashes.append(
            xxhash.xxh64_intdigest(struct.pack("<i", occurrences[kmer]), seed) % 2**32
        )
    offsets = [2**32 * i // num_sketches + 2**31 for i in range(num_sketches)]
    min_hashes = [
        sorted(hashes, key=lambda h: (h - offset) % 2**32)[:size] for offset in offsets
    ]
    return [sorted(sketch, key=hashes.index) for sketch in min_hashes]


def compute_similarities(
    spark, text: str, variants: list[str], **kwargs
) -> list[float]:
    rows = [(n, text, variant) for n, variant in enumerate(variants)]
    pairs_df = table(spark, rows, "n int, x string, y string")
    signatures = (
        order_minhash(column, sketches=512, **kwargs).alias(column) for column in "xy"
    )
    scored_df = pairs_df.select("n", *signatures).select(
        "n", signature_similarity("x", "y")
    )
    return [similarity for _, similarity in sorted(scored_df.collect())]


def test_signatures_match_full_sort_reference(spark):
    texts = ["", "one", "a b a b a b a b", *(prose(n, 10 * n) for n in range(1, 12))]
    rows = [(text, compute_reference_sketches(text, 16, 3)) for text in texts]
    cases_df = table(spark, rows, "text string, tuples array<array<bigint>>")
    signatures_df = cases_df.withColumn("signature", order_minhash("text", 2, 3, 16))
    comparison_df = signatures_df.selectExpr(
        "signature", "transform(tuples, t -> hash(t))"
    )
    actual, expected = zip(*comparison_df.collect())
    assert actual == expected


@pytest.mark.parametrize(
    "parameters", [{}, {"symbols": CHARACTER_PATTERN, "kmer_length": 12}]
)
def test_similarity_decreases_with_edit_rate(spark, parameters):
    words = prose("original", 800).split()
    rng = random.Random(0)
    variants = [
        " ".join("other" if rng.random() < edit_rate else word for word in words)
        for edit_rate in (0, 0.01, 0.05, 0.15, 1)
    ]
    scores = compute_similarities(spark, " ".join(words), variants, **parameters)
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_similarity_depends_on_kmer_order_and_multiplicity(spark):
    first = prose("first", 400)
    second = prose("second", 400)
    variants = [f"{second} {first}", f"{first} {second} " * 2]
    swapped, doubled = compute_similarities(spark, f"{first} {second}", variants)
    assert swapped == pytest.approx(1 / 2, abs=0.1) and doubled == pytest.approx(
        1 / 4, abs=0.1
    )


def test_edge_case_signatures_match_only_for_identical_word_sequences(spark):
    signatures_df = fingerprint_documents(documents(spark, EDGE_CASE_DOCUMENTS))
    rows = signatures_df.select("doc_id", signature_to_hex("signature")).collect()
    assert [doc_id for doc_id, _ in rows] == [
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    signatures = [bytes.fromhex(hex_signature) for _, hex_signature in rows]
    words = [tuple((text or "").split()) for _, text in EDGE_CASE_DOCUMENTS]
    assert len(set(zip(signatures, words))) == len(set(signatures)) == len(set(words))
    assert set(map(len, signatures)) == {4 * 64}


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
