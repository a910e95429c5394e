"""Detect benchmark contamination in training documents, including lightly edited copies.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and matched against
the documents in every partition, so the corpus is scanned but never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.llm.batches import (
    select_ids_and_bytes,
    limit_arrow_batch_size,
    iter_slices_by_bytes,
    to_utf8_bytes,
)
from pactmill.llm.qgram_filter import MatchRule, PassageIndex
from pactmill.scale.joins import null_safe_join
from pactmill.sources.scratch import stage

# Maximum bytes of benchmark text indexed at once. A larger item gets its own block.
BLOCK_BYTES = 2 << 20

_SCAN_BYTES = 1 << 18

_LEAKS_SCHEMA = """doc_id bigint, text_hash bigint, item_id bigint, passages_found int,
    passages int, fewest_edits int, start int, end int"""


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair with at least one matching passage.

    Each row has ``doc_id``, ``item_id``, ``passages_found`` out of the item's ``passages``, and the
    ``fewest_edits`` of any match. ``start`` and ``end`` are code point offsets spanning the matches,
    accurate to within the edit budget. ``text_hash`` distinguishes documents with duplicate or null ids.

    Null and empty texts never match, on either side. Duplicate documents are each reported, while
    benchmark items are deduplicated.
    """
    scans = (_scan(documents, block, rule) for block in _blocks(benchmark, block_bytes))
    return reduce(DataFrame.union, scans)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_ids`` and ``coverage`` for every row.

    ``coverage`` is the largest fraction of any item's passages that matched. Rows sharing an id,
    including a null id, are treated as one document.
    """
    leaks = (
        find_leaks(documents, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.col("passages_found") / F.col("passages")).alias("coverage"),
        )
    )
    item_ids = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    return null_safe_join(documents.select("doc_id"), leaks, ["doc_id"], "left").select(
        "doc_id",
        F.isnotnull("coverage").alias("contaminated"),
        F.size(item_ids).alias("n_items"),
        item_ids.alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage, preserving all columns.

    The last block is applied as a filter during the scan. An anti join removes other blocks' matches.
    """
    *other_blocks, last_block = _blocks(benchmark, block_bytes)
    filtered = limit_arrow_batch_size(documents).where(
        ~_contains_passage(last_block, rule)
    )
    if not other_blocks:
        return filtered
    join_keys = ["doc_id", "text_hash"]
    leaks = reduce(
        DataFrame.union, (_scan(documents, block, rule) for block in other_blocks)
    )
    keyed = filtered.select(
        "doc_id", F.xxhash64(to_utf8_bytes("text")), F.struct("*")
    ).toDF(*join_keys, "row")
    return null_safe_join(
        keyed, stage(leaks.select(*join_keys).distinct()), join_keys, "left_anti"
    ).select("row.*")


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Yield broadcast blocks of distinct (item id, text bytes) pairs. Always yields at least one."""
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    items = stage(benchmark.select("item_id", to_utf8_bytes("text")).distinct())
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield broadcast(block)
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text)
    yield broadcast(block)


def _scan(documents: DataFrame, block: Broadcast, rule: MatchRule) -> DataFrame:
    def match_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = pa.array([item_id for item_id, _ in block.value], pa.int64())
        index = PassageIndex([text for _, text in block.value], rule)
        for batch in batches:
            for chunk in iter_slices_by_bytes(batch["text"], _SCAN_BYTES):
                sub_batch = batch[chunk]
                row_indices, item_indices, match_stats = index.search(
                    sub_batch["text"].to_pylist()
                )
                columns = {
                    name: sub_batch[name].take(row_indices)
                    for name in ("doc_id", "text_hash")
                }
                yield pa.record_batch(
                    columns | {"item_id": item_ids.take(item_indices)} | match_stats
                )

    texts = select_ids_and_bytes(documents).withColumn("text_hash", F.xxhash64("text"))
    return texts.mapInArrow(match_block, _LEAKS_SCHEMA)


def _contains_passage(block: Broadcast, rule: MatchRule) -> Column:
    @F.arrow_udf("boolean")
    def contains_passage_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PassageIndex([text for _, text in block.value], rule)
        for texts in batches:
            has_match = np.zeros(len(texts), bool)
            for chunk in iter_slices_by_bytes(texts, _SCAN_BYTES):
                row_indices, _, _ = index.search(texts[chunk].to_pylist())
                has_match[chunk.start + row_indices] = True
            yield pa.array(has_match)

    return contains_passage_udf(to_utf8_bytes("text"))
