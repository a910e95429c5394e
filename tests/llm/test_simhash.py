import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pactmill.llm import queries
from pactmill.llm.covering_codes import GOLAY_23, HAMMING_63, CoveringCode, blocks_for
from pactmill.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    read_stored_rows,
    table,
    sort_rows,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, fingerprint and connected component by comparing all pairs."""
    fingerprints = [fingerprint(text) for _, text in rows]
    components = {fp: {fp} for fp in fingerprints}
    for fp, other_fp in combinations(components, 2):
        if (fp ^ other_fp).bit_count() <= 2:
            merged = components[fp] | components[other_fp]
            components.update(dict.fromkeys(merged, merged))
    docs = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    docs_with_id = [(doc_id, fp) for doc_id, fp in docs if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (key for key, other_fp in docs_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for doc_id, fp in docs
    ]


def test_stored_documents_match_all_pairs_reference(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{fp:016x}", component) for doc_id, fp, component in groups(rows)
    ]
    assert sort_rows(queries.near_duplicates(spark, corpus_dir)) == sort_rows(expected)


@pytest.mark.usefixtures("tiny_limits")
def test_groups_near_duplicates_transitively(spark):
    rows = [
        (step, prose("base", 600) + " " + prose("tail", 60)[: 4 * step])
        for step in range(40)
    ]
    result_df = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    expected = groups(rows)
    assert sort_rows(result_df) == sort_rows(
        (doc_id, component) for doc_id, _, component in expected
    )
    assert any(
        (fp ^ expected[component][1]).bit_count() > 2 for _, fp, component in expected
    )


@pytest.mark.parametrize("blocks", [*map(blocks_for, (1, 10**6, 10**12)), [HAMMING_63]])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_anchors_equal_nearest_codewords_of_hamming_neighbours(blocks, distance):
    code = CoveringCode(blocks, distance)
    word = random.Random(distance).getrandbits(64)
    flips = (
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    )
    neighbours = np.array(
        [word ^ sum(1 << bit for bit in bits) for bits in flips], np.uint64
    )
    _, anchors = code.within_reach(neighbours[:1])
    assert sorted(anchors) == sorted(set(code.homes(neighbours)))


def test_words_are_within_covering_radius_of_a_codeword():
    words = np.arange(0, 1 << 23, 97, dtype=np.uint64)
    codewords = CoveringCode([GOLAY_23], 0).homes(words)
    assert (
        np.bitwise_count(words ^ codewords).max() == 3
        and not GOLAY_23.syndromes(codewords).any()
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_finds_all_pairs_in_skewed_anchor_bucket(spark, distance):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randint(1, 3)) for _ in range(400))
    fingerprints = sorted(
        {(centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips}
    )
    distances = {
        (a, b): ((a ^ b) % 2**64).bit_count() for a, b in combinations(fingerprints, 2)
    }
    expected = {pair for pair, bits in distances.items() if bits <= distance}
    pairs = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint bigint"), distance
    ).collect()
    assert {tuple(sorted(pair)) for pair in pairs} == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(df)
    grouped = zip(EDGE_CASE_DOCUMENTS, groups(EDGE_CASE_DOCUMENTS))
    expected = {row for row, (doc_id, _, component) in grouped if doc_id == component}
    assert deduplicated_df.columns == df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(expected)


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
