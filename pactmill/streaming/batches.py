"""Shared streaming helpers for starting queries, deduplication and key lookups."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pactmill.scale.ordering import deduplicate_within_batches
from pactmill.scale.totals import ObservedTotals
from pactmill.sources.scratch import staged

_MAX_ID_RANGES = 64


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint_location: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its ID.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. With
    ``None``, it processes the available data and terminates. For stateful streams, the handler must
    fully consume every batch, including replays, because Spark commits state as the batch is read.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(batch_handler)
    )
    return writer.option("checkpointLocation", checkpoint_location).start()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` across its entire history.

    Rows are first deduplicated locally to avoid shuffling every duplicate to the task that holds
    its key's state.
    """
    return deduplicate_within_batches(stream_df, key).dropDuplicates([key])


@contextmanager
def held_for_lookup(batch: DataFrame, key: str) -> Iterator[tuple[DataFrame, Column]]:
    """Persist a batch from ``deduplicate_stream`` and yield it with its ID range filter.

    The rows stay on executor disks, still partitioned by the key, so joining on it avoids another
    shuffle. Only the IDs are staged, so computing their ranges does not read the other columns.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        bounds = ObservedTotals(batch.select(key), F.min(key), F.max(key))
        with staged(bounds.rows) as ids:
            id_range_filter = build_id_range_filter(ids, key, bounds.get())
        yield batch, id_range_filter
    finally:
        batch.unpersist()


def build_id_range_filter(
    batch: DataFrame, id_column: str, bounds: Row | None = None
) -> Column:
    """Build a filter covering all IDs in a materialized batch, for Parquet predicate pushdown.

    The IDs are bucketed into at most 64 tight ranges, so a late row adds only its own range to the
    scan, not everything between it and the rest of the batch. Passing the minimum and maximum ID
    as ``bounds`` scans the batch once instead of twice.
    """
    min_id, max_id = bounds or batch.agg(F.min(id_column), F.max(id_column)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.expr(f"{id_column} div {(max_id - min_id) // (_MAX_ID_RANGES - 1) + 1}")
    id_ranges = batch.groupBy(bucket).agg(F.min(id_column), F.max(id_column)).collect()
    return F.expr(
        " OR ".join(
            f"{id_column} BETWEEN {low} AND {high}" for _, low, high in id_ranges
        )
    )
