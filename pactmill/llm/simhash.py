"""Near-duplicate detection with SimHash (Charikar, 2002) and anchor points (Afrati et al., 2014).

The codewords of a covering code serve as anchors. Each distinct fingerprint is bucketed by its
nearest anchor, then replicated to every anchor within the covering radius plus the distance
threshold and compared with that anchor's bucket. This finds every matching pair, and exact
duplicates are processed only once.

Many near duplicates would skew a single bucket. Their fingerprints use a finer code instead, whose
buckets hold at most ``MAX_BUCKET_SIZE`` entries, avoiding all-pairs comparison of large groups.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.llm.batches import limit_arrow_batch_size, to_utf8_bytes
from pactmill.llm.covering_codes import HAMMING_63, CoveringCode, blocks_for
from pactmill.scale.components import connected_components
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import drop_copies
from pactmill.sources.scratch import stage

SEED = 42

# Each fine-code anchor covers 64 words of 63 bits, times two values for the remaining bit.
MAX_BUCKET_SIZE = 128

_SHINGLE_BATCH_SIZE = 1 << 16
_FINGERPRINT_BATCH_SIZE = 1 << 10


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in the XXH64 of more than half the word shingles, counting duplicates.
    Words are split on ASCII whitespace and A to Z are lower-cased. A text shorter than one shingle
    is treated as a single shingle. Null, empty and blank texts have fingerprint zero.
    """

    def compute_fingerprint(content: bytes) -> int:
        words = content.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, texts.to_pylist()), pa.int64())

    return fingerprints(to_utf8_bytes(text))


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Duplicate rows are preserved. Rows with a null id are
    linked like any other; a component with only null ids has a null ``component_id``.
    """
    members, groups = _group_fingerprints(documents, shingle_words, max_distance)
    canonical_ids = stage(
        groups.where("members > 1").select("fingerprint", "leader.doc_id")
    )
    joined = skew_join(
        members, canonical_ids.toDF("fingerprint", "leader_id"), ["fingerprint"], "left"
    )
    return joined.select(
        "doc_id", "fingerprint", F.coalesce("leader_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Exactly one row per group is kept, even if rows are duplicated. A row with a null id is kept
    only if its group has no non-null id.
    """
    _, groups = _group_fingerprints(documents, shingle_words, max_distance)
    id_or_zero = F.coalesce("doc_id", F.lit(0)).alias("id")
    canonical_keys = (
        groups.where("fingerprint = root")
        .select("leader.*")
        .select(id_or_zero, "row_hash")
    )
    rows = documents.select(id_or_zero, _row_hash(), F.struct("*").alias("row"))
    deduplicated = drop_copies(rows, "id", "row_hash").join(
        canonical_keys, ["id", "row_hash"], "left_semi"
    )
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return pairs ``(a, b)`` of distinct fingerprints within Hamming distance ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned more than once. A pair may
    appear in both directions. Replication grows steeply with the distance; the practical limit
    is about 4.
    """
    coarse = CoveringCode(blocks_for(fingerprints.count()), max_distance)
    fine = CoveringCode([HAMMING_63], max_distance)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            columns = np.stack([values, coarse.homes(values), fine.homes(values)]).view(
                np.int64
            )
            yield pa.record_batch(list(columns), ["fingerprint", "home", "fine_home"])

    def replicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_skewed = batch["crowded"].to_numpy(zero_copy_only=False)
            for code, mask in ((coarse, ~is_skewed), (fine, is_skewed)):
                values = batch["fingerprint"].to_numpy()[mask]
                for start in range(0, len(values), _FINGERPRINT_BATCH_SIZE):
                    chunk = values[start : start + _FINGERPRINT_BATCH_SIZE]
                    indices, anchors = code.within_reach(chunk.view(np.uint64))
                    yield pa.record_batch(
                        {"anchor": anchors.view(np.int64), "a": chunk[indices]}
                    )

    bucketed = stage(
        fingerprints.select("fingerprint").mapInArrow(
            assign_buckets, "fingerprint bigint, home bigint, fine_home bigint"
        )
    )
    skewed_buckets = stage(
        bucketed.groupBy("home").count().where(F.col("count") > MAX_BUCKET_SIZE)
    )
    bucketed = skew_join(bucketed, skewed_buckets, ["home"], "left").withColumn(
        "crowded", F.isnotnull("count")
    )
    probe_side = bucketed.select("fingerprint", "crowded").mapInArrow(
        replicate, "anchor long, a long"
    )
    bucket_keys = F.array_compact(
        F.array("fine_home", F.when(~F.col("crowded"), F.col("home")))
    )
    build_side = bucketed.select(
        F.explode(bucket_keys).alias("anchor"), F.col("fingerprint").alias("b")
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    candidate_pairs = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    return candidate_pairs.where(distance.between(1, max_distance)).select("a", "b")


def _row_hash() -> Column:
    """Return a hash that distinguishes rows with the same (or null) id but different texts."""
    return F.xxhash64("doc_id", "text").alias("row_hash")


def _group_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``root``, ``leader`` and ``members``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = stage(
        limit_arrow_batch_size(documents).select("doc_id", _row_hash(), fingerprint)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_hash")
    distinct = stage(
        members.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("members")
        )
    )
    roots = connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = stage(distinct.join(roots, "fingerprint", "left"))
    linked = with_roots.where("root IS NOT NULL")
    component_stats = linked.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("members").alias("members")
    )
    merged = skew_join(linked.select("fingerprint", "root"), component_stats, ["root"])
    singletons = with_roots.where("root IS NULL").withColumn(
        "root", F.col("fingerprint")
    )
    return members, singletons.unionByName(merged)
