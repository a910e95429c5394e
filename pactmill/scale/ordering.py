"""Row numbering and running counts that avoid sorting a whole group in a single task."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.scale.blocks import collect_sample
from pactmill.scale.joins import null_safe_join
from pactmill.sources.scratch import checkpoint

_RANGES_PER_PARTITION = 4
_SAMPLE_PER_RANGE = 16


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies a constant row number limit before the shuffle, so each task shuffles at
    most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def drop_copies(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by key. Rows that share a key must be exact duplicates.

    Like ``distinct``, this drops duplicates before the shuffle, but it compares only the key,
    still allows column pruning, and lets a later join on the key reuse the partitioning.
    """
    return top_n_per_group(df, keys, keys, 1, "_copy").drop("_copy")


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch, which reduces key skew without a sort."""

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    return df.mapInArrow(deduplicate, df.schema)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], restart_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based global row number. ``order_by`` must not produce ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset using the
    per-partition row counts. ``restart_by`` names low-cardinality columns, such as a tag; the
    numbering restarts for each of their values.
    """
    sorted_df = checkpoint(
        df.orderBy(*restart_by, *order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    run_key = [*restart_by, "_partition"]
    runs = sorted_df.groupBy(*run_key).agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    runs = runs.toArrow().sort_by("first")

    running_counts, offsets = Counter(), []
    for run in runs.to_pylist():
        group = tuple(run[column] for column in restart_by)
        offsets.append(running_counts[group] + 1 - run["first"])
        running_counts[group] += run["rows"]
    offset_table = runs.select(run_key).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )

    return (
        null_safe_join(
            sorted_df,
            F.broadcast(df.sparkSession.createDataFrame(offset_table)),
            run_key,
            "inner",
        )
        .withColumn("position", F.col("_serial") + F.col("_shift"))
        .drop("_partition", "_serial", "_shift")
    )


def with_range_bucket(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the approximate quantile bucket of a non-null numeric column.

    A window partitioned by group and bucket covers only a fraction of an average task's rows,
    regardless of the group size or how the values are spaced.
    """
    num_buckets = _RANGES_PER_PARTITION * settings.SHUFFLE_PARTITIONS.value_for(df)
    sample = collect_sample(
        df.select(input_col), df.count(), num_buckets * _SAMPLE_PER_RANGE
    )
    values = np.sort(sample[input_col].to_numpy().astype(float))
    boundaries = np.unique(values[::_SAMPLE_PER_RANGE]).tolist() or [0.0]
    splits = [float("-inf"), *boundaries, float("inf")]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
