"""Check that skew-handling helpers match naive implementations and spread work across partitions."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from pactmill.functions.matrices import to_numpy
from pactmill.scale.blocks import collect_if_small
from pactmill.scale.components import connected_components
from pactmill.scale.joins import null_safe_join, skew_join
from pactmill.scale.ordering import with_position, with_range_bucket
from pactmill.scale.ranking import Ranking, rank_all
from pactmill.scale.totals import ObservedTotals
from pactmill.sources.scratch import stage
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("tiny_limits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_salted_join_matches_unsalted_join(spark, how, key_type):
    df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (4, "d"), (5, "e")],
        f"key {key_type}, detail string",
    )
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


@pytest.mark.usefixtures("tiny_limits", "fixed_partitions")
@pytest.mark.parametrize("row_count", [None, "rows"])
def test_skew_join_spreads_identical_rows_across_partitions(spark, row_count):
    duplicates_df = spark.range(0, 4_000, numPartitions=16).selectExpr(
        "id div 9999 AS key"
    )
    lookup_df = spark.range(3).selectExpr("id AS key", "if(id = 0, 4000, NULL) AS rows")
    joined_df = skew_join(duplicates_df, lookup_df, ["key"], row_count=row_count)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) <= 2_000


def test_broadcast_skips_sampling_only_when_lookup_size_is_known(spark):
    failing_df = spark.range(9).where("assert_true(id < 0) IS NULL")
    lookup_df = stage(spark.range(3))
    assert skew_join(failing_df, lookup_df.distinct(), ["id"]).columns == ["id"]
    with pytest.raises(PySparkException):
        skew_join(
            failing_df, lookup_df.selectExpr("id", "explode(sequence(0, id))"), ["id"]
        )


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("restart_by", [(), ("tag",)])
def test_with_position_matches_row_number(spark, restart_by):
    df = spark.range(2_000).selectExpr(
        "id", "nullif(id % 3, 0) AS tag", "if(id % 2 = 0, 7, hash(id) % 50) AS score"
    )
    order_by = [F.desc("score"), "id"]
    expected_position = F.row_number().over(
        Window.partitionBy(*restart_by).orderBy(*order_by)
    )
    numbered_df = with_position(df, order_by, restart_by)
    assert_same_rows(numbered_df, df.withColumn("position", expected_position))


def test_range_buckets_are_balanced_and_ordered_for_skewed_values(spark):
    df = spark.range(8_000).selectExpr("id * id * id * id AS value")
    buckets = with_range_bucket(df, "value", "part").groupBy("part")
    bucket_stats = collect_sorted_rows(
        buckets.agg(F.min("value"), F.max("value"), F.count("*"))
    )
    assert max(size for *_, size in bucket_stats) < 8_000 / 6
    assert all(prev[2] < curr[1] for prev, curr in zip(bucket_stats, bucket_stats[1:]))


def test_collect_if_small_respects_row_limit(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(6), 5) is None


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_ranking_matches_brute_force_with_ties_and_exclusions(spark, request, limits):
    request.getfixturevalue(limits)
    df = spark.range(0, 90, numPartitions=3).selectExpr(
        "id", "pmod(hash(id), 12) AS value"
    )
    queries_df = spark.range(15).selectExpr("id AS target", "int(id % 4 + 1) AS k")

    def make_scorer(batch):
        def score(query_batch):
            distance = (
                to_numpy(batch["value"]) - to_numpy(query_batch["target"])[:, None]
            )
            return np.where(distance < 0, np.inf, distance)

        return score

    ranked_df = rank_all(df, queries_df, Ranking(make_scorer, 4, ("target",), ("id",)))
    expected = [
        (target, rank, row_id)
        for target, k in collect_sorted_rows(queries_df)
        for rank, (_, row_id) in enumerate(
            [
                pair
                for pair in collect_sorted_rows(df, "value", "id")
                if pair[0] >= target
            ][:k],
            1,
        )
    ]
    assert collect_sorted_rows(ranked_df, "target", "rank", "id") == expected


@pytest.mark.parametrize("limits", ["spark", "tiny_limits"])
def test_connected_components_of_chain_star_and_pair(spark, request, limits):
    request.getfixturevalue(limits)
    chain = [f"c{i}" for i in random.Random(1).sample(range(400), 400)]
    star = ["hub", *(f"s{i}" for i in range(200))]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in star),
        ("x", "y"),
        ("y", "x"),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    components_df = roots_df.groupBy("root").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(components_df, "nodes") == [
        (sorted(chain),),
        (sorted(star),),
        (["x", "y"],),
    ]


@pytest.mark.parametrize("size", [0, 90])
@pytest.mark.parametrize(
    "use",
    [
        pytest.param(lambda df: df, id="read once"),
        pytest.param(lambda df: df.orderBy(F.desc("key")), id="sampled and read again"),
        pytest.param(
            lambda df: df.where("key * key < 0").distinct(), id="no rows come out"
        ),
        pytest.param(lambda df: df.where(F.lit(False)), id="never read"),
    ],
)
def test_observed_totals_are_exact_regardless_of_scan_count(spark, size, use):
    df = spark.range(size).selectExpr("nullif(id % 3, 0) AS key")
    totals = ObservedTotals(df, F.count("*"), F.count_if(F.isnull("key")))
    stage(use(totals.rows))
    assert tuple(totals.get()) == (size, size // 3)
