"""Many-to-one joins that handle skew by spreading hot keys across tasks."""

import math
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.columns import sum_or_zero
from pactmill.sources.scratch import stage

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 25

# Salts hash to random partitions, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8

# Spark logical plan node names.
_SOURCE_PLAN_NODES = ("LogicalRelation", "LocalRelation")
_NON_EXPANDING_PLAN_NODES = (
    "Aggregate",
    "Filter",
    "Project",
    "Union",
    "Window",
    "WindowGroupLimit",
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def upsert(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``updates`` plus the ``existing`` rows whose key is not in ``updates``."""
    return (
        existing.join(updates, key, "left_anti")
        .select(existing.columns)
        .unionByName(updates)
    )


def repartitioned_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str, num_partitions: int
) -> DataFrame:
    """Run an inner or left sort-merge join on an unskewed key with a fixed partition count.

    If the source files of ``lookup`` are known to be small, it is broadcast instead.
    """
    if estimate_source_bytes(lookup) <= settings.BROADCAST_BYTES.value_for(lookup):
        return df.join(F.broadcast(lookup), key, how)
    partitioned_lookup = lookup.repartition(num_partitions, key).hint("merge")
    return df.repartition(num_partitions, key).join(partitioned_lookup, key, how)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
    row_count: str | None = None,
) -> DataFrame:
    """Run ``null_safe_join`` against a ``lookup`` with few rows per key, salting the hot keys.

    If the source files of ``lookup`` are known to be small, it is broadcast. Otherwise a hot key's
    rows are spread over several salts and its lookup rows are replicated for each; other keys are
    joined as usual. Hot keys are detected by sampling ``profile``, which defaults to ``df`` and
    may be any DataFrame with the same keys that is cheaper to scan. If ``row_count`` names a
    column of ``lookup`` holding each key's row count, only ``lookup`` is scanned to detect them.
    """
    if estimate_source_bytes(lookup) <= settings.BROADCAST_BYTES.value_for(lookup):
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    # Cast before hashing so both sides agree on the hot keys even if their key types differ.
    key_hash = F.xxhash64(*(F.col(key).try_cast(dict(df.dtypes)[key]) for key in keys))
    if row_count:
        hot_keys = _estimate_hot_keys(lookup.select(key_hash, row_count))
    else:
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / settings.HOT_KEY_ROWS.value_for(df))
        sample = (
            (df if profile is None else profile).select(*keys).sample(fraction, seed=0)
        )
        hot_keys = _estimate_hot_keys(sample.select(key_hash, F.lit(1 / fraction)))
    if not hot_keys:
        return null_safe_join(df, lookup, keys, how)
    is_hot = key_hash.isin(list(hot_keys))
    num_salts = math.ceil(_SALTS_PER_PARTITION * max(hot_keys.values()))
    # Salts are deterministic across task retries. Adding the partition ID spreads exact duplicates.
    salt = F.pmod(F.hash(*df.columns) % num_salts + F.spark_partition_id(), num_salts)
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    salted = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def find_rows_with_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the rows with a duplicate key, adding ``group_size`` and per-key ``aggregates``.

    Uses an aggregation and a join because a window would put the largest group in a single task.
    """
    df = stage(df)
    group_stats = df.groupBy(*keys).agg(F.count("*").alias("group_size"), *aggregates)
    return skew_join(df, group_stats.where("group_size > 1"), keys)


def estimate_source_bytes(df: DataFrame) -> float:
    """Return the size of the source files of ``df``, or infinity if its plan can add rows."""

    def get_plan_bytes(plan: JavaObject) -> float:
        if plan.nodeName() in _SOURCE_PLAN_NODES:
            return int(str(plan.stats().sizeInBytes()))
        if plan.nodeName() not in _NON_EXPANDING_PLAN_NODES:
            return math.inf
        children = plan.children()
        return sum(
            get_plan_bytes(children.apply(index)) for index in range(children.size())
        )

    return get_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def _estimate_hot_keys(key_counts: DataFrame) -> dict[int, float]:
    """Map each hot key's hash to its row count as a multiple of the average partition size.

    ``key_counts`` holds key hashes and row counts. A key is hot if it exceeds both ``HOT_KEY_ROWS``
    and half an average partition. A wrong estimate affects load balance, never the result.
    """
    num_partitions = settings.SHUFFLE_PARTITIONS.value_for(key_counts)
    # At most 2 * num_partitions keys can be hot. The rollup adds the grand total as a null hash.
    totals = (
        key_counts.toDF("hash", "rows")
        .rollup("hash")
        .agg(sum_or_zero("rows").alias("rows"))
    )
    top_counts = dict(totals.orderBy(F.desc("rows")).take(2 * num_partitions + 1))
    partition_size = top_counts.pop(None, 0) / num_partitions
    threshold = max(settings.HOT_KEY_ROWS.value_for(key_counts), partition_size / 2)
    return {
        key: count / partition_size
        for key, count in top_counts.items()
        if count > threshold
    }
