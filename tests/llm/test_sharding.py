import random
import zlib
from collections import Counter, defaultdict

import pytest

from pactmill.llm import queries
from pactmill.llm.sharding import assign_shards, build_group_links
from tests.llm.support import read_stored_rows, table, sort_rows

SIZES_SCHEMA = "doc_id bigint, size bigint"
LINKS_SCHEMA = "a bigint, b bigint"


def get_shard_sizes(rows: list) -> Counter:
    """Return each shard's total size, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def compute_edge_cut_ratio(rows: list, edges: list[tuple]) -> float:
    shard_by_id = {row.doc_id: row.shard for row in rows}
    return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) / len(edges)


def test_stored_documents_are_balanced_with_duplicates_colocated(spark, data_dir):
    texts = {
        key: text.encode()
        for key, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    }
    rows = queries.balanced_shards(spark, data_dir).collect()
    expected = [(key, len(text) + 8, zlib.crc32(text)) for key, text in texts.items()]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    sizes = get_shard_sizes(rows)
    assert sorted(sizes) == list(range(24)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
    assignments = {(texts[row.doc_id], row.shard) for row in rows}
    assert len(assignments) == len(set(texts.values())) < len(rows)


def test_full_shards_swap_documents_to_colocate_communities(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 12 * 12 + rng.randrange(12))
        for node in range(480)
        for _ in range(4)
    ]
    edges = [(a, b) for a, b in edges if a != b]
    nodes_df = table(spark, [(node, 10) for node in range(480)], SIZES_SCHEMA)
    rows = assign_shards(
        nodes_df, table(spark, edges, LINKS_SCHEMA), 4, slack=0.05, sweeps=6
    ).collect()
    assert max(get_shard_sizes(rows).values()) <= 1.05 * 1_200
    assert compute_edge_cut_ratio(rows, edges) < 0.15


@pytest.mark.usefixtures("tiny_limits")
def test_skewed_group_fills_one_shard_and_overflows(spark):
    input_rows = [(n, 10, "hot" if n % 3 == 0 else None) for n in range(600)]
    nodes_df = table(spark, input_rows, f"{SIZES_SCHEMA}, text string")
    rows = assign_shards(nodes_df, build_group_links(nodes_df, "text"), 6).collect()
    assert all(980 <= size <= 1_020 for size in get_shard_sizes(rows).values())
    assert max(Counter(row.shard for row in rows if row.text).values()) >= 95


def test_assigns_slot_to_every_edge_case_row(spark):
    sizes = [
        (None, 5),
        (None, 5),
        (1, None),
        (2, 5),
        (2, 5),
        (3, 5),
        (4, 10**12),
        (2**63 - 1, 0),
    ]
    edges = [(2, 3), (3, 2), (2, 3), (1, 1), (None, 4), (1, 99)]
    nodes_df = table(spark, sizes, SIZES_SCHEMA)
    sharded_df = assign_shards(nodes_df, table(spark, edges, LINKS_SCHEMA), 20)
    rows = sharded_df.collect()
    assert sorted(sharded_df.columns) == sorted(nodes_df.columns) and set(
        get_shard_sizes(rows)
    ) <= set(range(20))
    assert sort_rows(row[:2] for row in rows) == sort_rows(sizes)
    assert len({row.shard for row in rows if row.doc_id in (2, 3)}) == 1


def test_empty_input(spark):
    assert (
        assign_shards(
            table(spark, [], SIZES_SCHEMA), table(spark, [], LINKS_SCHEMA), 3
        ).collect()
        == []
    )
