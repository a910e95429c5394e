"""Co-locate linked documents by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start in evenly sized shards. In each sweep, every document counts its neighbours
per shard and proposes a move to the shard with the most. Moves from one shard to another are
accepted, highest gain first, up to a quota: the flow in the opposite direction plus a share of the
target's spare capacity. Finally, unlinked documents are assigned to even out the shard sizes.

All steps are DataFrame operations; the driver only ever collects one value per shard.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactmill.llm.expressions import count_below
from pactmill.scale.joins import skew_join
from pactmill.sources.scratch import IterationState, stage, staged

# Number of independent buckets for running totals, so that no task sorts a whole shard.
_OFFSET_BUCKETS = 4_096

# Documents above this fraction of a shard are too large for final balancing, so are assigned first.
_LARGE_DOCUMENT_FRACTION = 0.02

# A sweep that co-locates at most this fraction of the links has effectively converged.
_CONVERGENCE_THRESHOLD = 0.005


def build_group_links(documents: DataFrame, group_col: str) -> DataFrame:
    """Return links ``(a, b)`` from each ``doc_id`` to the smallest id in its non-null group."""
    members = documents.select(
        F.col("doc_id").alias("a"), F.col(group_col).alias("group")
    ).dropna()
    min_ids = members.groupBy("group").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    min_ids = stage(min_ids.where("b != last").drop("last"))
    return skew_join(members, min_ids, ["group"]).where("a != b").select("a", "b")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    sweeps: int = 10,
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` to rows with ``doc_id`` and ``size``.

    Shard capacity is the mean shard size times ``1 + slack``. Documents are never split, so sizes
    are balanced only to within a few documents. A group of linked documents that exceeds the
    capacity is spread over several shards. ``documents`` is scanned several times.

    A null size counts as zero. Every row gets its own slot: rows that share a linked id move
    together, and rows with a null id are unlinked. Self-links and links to null or unknown ids are
    ignored, and duplicate links count once. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size")
    rows = documents.drop("shard", "slot").select(
        "doc_id", size, F.struct("*").alias("row")
    )
    total_size = _sum_column(rows, "size")
    mean_shard_size = total_size / n_shards

    edges = stage(_to_undirected_edges(links))
    assignments = _assign_initial_shards(
        rows, edges, n_shards, _LARGE_DOCUMENT_FRACTION * mean_shard_size
    )
    assignments = _propagate_shard_labels(
        assignments, edges, n_shards, mean_shard_size * (1 + slack), sweeps
    )

    loads = _get_shard_sizes(assignments, n_shards)
    rows = stage(
        skew_join(rows, assignments.select("doc_id", "shard"), ["doc_id"], "left")
    )
    newly_assigned = _fill_least_loaded_shards(
        rows.where("shard IS NULL"), loads, total_size - sum(loads)
    )
    sharded = stage(rows.where("shard IS NOT NULL").unionByName(newly_assigned))
    with_slots = _with_offset(sharded, F.lit(1), ["shard"])
    return with_slots.select("row.*", "shard", F.col("offset").alias("slot"))


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    pairs = links.where("a != b").select("a", "b")
    return pairs.union(pairs.select("b", "a")).distinct().toDF("doc_id", "neighbour")


def _assign_initial_shards(
    rows: DataFrame, edges: DataFrame, n_shards: int, size_threshold: float
) -> DataFrame:
    """Assign an arbitrary initial shard to documents that are linked or exceed ``size_threshold``.

    The result has columns ``doc_id``, ``size``, ``degree`` and ``shard``.
    """
    sizes = (
        rows.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.sum("size").alias("size"))
    )
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    doc_stats = sizes.join(degrees, "doc_id", "left")
    initial_docs = stage(
        doc_stats.where(F.isnotnull("degree") | (F.col("size") > size_threshold))
    )
    return stage(
        _fill_least_loaded_shards(
            initial_docs, [0] * n_shards, _sum_column(initial_docs, "size")
        )
    )


def _propagate_shard_labels(
    assignments: DataFrame,
    edges: DataFrame,
    n_shards: int,
    capacity: float,
    sweeps: int,
) -> DataFrame:
    """Run up to ``sweeps`` iterations of label propagation.

    Stop early if no move has a positive gain, or two consecutive sweeps have negligible gain.
    """
    gain_threshold = _CONVERGENCE_THRESHOLD * edges.count() / 2
    state = IterationState(assignments.sparkSession)
    gains = []
    for sweep in range(sweeps):
        with staged(_propose_moves(assignments, edges, sweep)) as proposals:
            if proposals.isEmpty():
                break
            spare_capacity = [
                capacity - load for load in _get_shard_sizes(assignments, n_shards)
            ]
            with staged(
                _select_moves_within_quota(proposals.where("may_move"), spare_capacity)
            ) as moves:
                gains.append(_sum_column(moves, "gain"))
                updated = assignments.join(moves, "doc_id", "left")
                updated = updated.withColumn("shard", F.coalesce("target", "shard"))
                assignments = state.advance(updated.select(assignments.columns))
        if sweep and max(gains[-2:]) <= gain_threshold:
            break
    return assignments


def _propose_moves(assignments: DataFrame, edges: DataFrame, sweep: int) -> DataFrame:
    """Return the documents that have more neighbours in a ``target`` shard than in their own.

    To stop two neighbours from simply swapping shards, ``may_move`` requires a higher-ranked
    neighbour in the target. Even sweeps rank by degree, which co-locates star graphs in one step.
    Odd sweeps rank by hash, which lets high-degree nodes move too.
    """
    degree = F.col("degree") * (1 - sweep % 2)
    rank = F.struct(
        degree.alias("degree"), F.xxhash64(F.lit(sweep), "doc_id").alias("lot")
    )
    neighbours = assignments.select("doc_id", "shard", rank).toDF(
        "neighbour", "target", "rank"
    )
    neighbour_counts = (
        skew_join(edges, neighbours, ["neighbour"])
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("votes"), F.max("rank").alias("top_rank"))
    )
    # The collected list is bounded: each document has at most one row per shard.
    candidates = neighbour_counts.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("target", "votes"))).alias("votes"),
        F.max(F.struct("votes", "top_rank", "target")).alias("best"),
    )
    current_shard_votes = F.coalesce(F.try_element_at("votes", "shard"), F.lit(0))
    proposals = assignments.join(candidates, "doc_id").select(
        "doc_id",
        "size",
        "shard",
        "best.target",
        (F.col("best.votes") - current_shard_votes).alias("gain"),
        (F.col("best.top_rank") > rank).alias("may_move"),
    )
    return proposals.where("gain > 0")


def _select_moves_within_quota(
    proposals: DataFrame, spare_capacity: Sequence[float]
) -> DataFrame:
    """Return ``doc_id``, ``target`` and ``gain`` for moves within their shard pair's quota."""
    pair_key = ["shard", "target"]
    pair_window = Window.partitionBy(F.least(*pair_key), F.greatest(*pair_key))
    target_window = Window.partitionBy("target")
    requested = F.col("wanted")
    headroom = F.lit(list(spare_capacity))[F.col("target")]
    # One partition is enough: there is one row per shard pair, regardless of document count.
    flows = proposals.groupBy(*pair_key).agg(F.sum("size").alias("wanted")).coalesce(1)
    flows = flows.withColumn(
        "traded", F.least(requested, F.sum(requested).over(pair_window) - requested)
    )
    # Spare capacity goes to flow not offset by swaps. An overfull shard receives less than it sends.
    weight = F.when(headroom >= 0, requested - F.col("traded")).otherwise(
        F.col("traded")
    )
    share = F.coalesce(
        F.try_divide(weight, F.sum(weight).over(target_window)), F.lit(0.0)
    )
    quotas = flows.select(
        *pair_key, (F.col("traded") + headroom * share).alias("quota")
    )

    ranked = _with_offset(
        proposals, F.col("size"), pair_key, tier=-F.floor(F.log2("gain"))
    )
    accepted = ranked.join(quotas, pair_key).where("offset + size <= quota")
    return accepted.select("doc_id", "target", "gain")


def _fill_least_loaded_shards(
    rows: DataFrame, loads: Sequence[int], incoming_size: int
) -> DataFrame:
    """Set ``shard`` so that rows totalling ``incoming_size`` even out the least-loaded shards."""
    cumulative_loads = accumulate(sorted(loads))
    target_load = min(
        (total + incoming_size) / n for n, total in enumerate(cumulative_loads, 1)
    )
    boundaries = list(accumulate(max(target_load - load, 0.0) for load in loads))
    midpoint = F.col("offset") + F.col("size") / 2
    shard = F.least(count_below(F.lit(boundaries), midpoint), F.lit(len(loads) - 1))
    return _with_offset(rows, F.col("size")).withColumn("shard", shard).drop("offset")


def _with_offset(
    rows: DataFrame,
    weight: Column,
    group_cols: Sequence[str] = (),
    tier: Column | int = 0,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``weight`` per group, in tier then hash order."""
    bucket = F.lit(tier) * _OFFSET_BUCKETS + F.pmod(
        F.xxhash64("doc_id", "size"), F.lit(_OFFSET_BUCKETS)
    )
    bucketed = rows.withColumn("lane", bucket)
    bucket_key = [*group_cols, "lane"]

    def sum_preceding(
        value: Column, partition_cols: Sequence[Column | str], *order_cols: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    totals = bucketed.groupBy(*bucket_key).agg(F.sum(weight).alias("total"))
    starts = totals.select(
        *bucket_key,
        sum_preceding(F.col("total"), group_cols, "lane").alias("lane_start"),
    )
    offset = F.col("lane_start") + sum_preceding(weight, bucket_key, "doc_id", "size")
    return (
        bucketed.join(starts, bucket_key)
        .withColumn("offset", offset)
        .drop("lane", "lane_start")
    )


def _get_shard_sizes(assignments: DataFrame, n_shards: int) -> list[int]:
    sizes = dict(assignments.groupBy("shard").sum("size").collect())
    return [sizes.get(shard, 0) for shard in range(n_shards)]


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
