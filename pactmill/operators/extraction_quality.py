"""Extraction quality metrics by confidence threshold, filing year, day and element type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactmill.functions.columns import is_finite, sum_or_zero
from pactmill.functions.scores import (
    in_unit_range,
    is_confident,
    risk_tier,
    tier_counts,
)
from pactmill.operators.expectations import SILVER_RULES, satisfies
from pactmill.operators.explorer import MISSING_PLACEHOLDER
from pactmill.scale.ordering import drop_copies, top_n_per_group

THRESHOLDS_PCT = (50, 60, 70, 80, 90)
PERCENTILES = (1, 5, 25, 50, 75, 95)

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 400

# Sketches of 2**14 hashes are exact up to that many values and within about 0.8% beyond.
_SKETCH_LOG_SIZE = 14

# Every task builds a sketch for a frequent governing law, so pre-merge them in this many groups.
_SKETCH_MERGE_GROUPS = 256

_SECONDS_PER_DAY = 86_400


def sweep_thresholds(
    elements: DataFrame, thresholds_pct: Sequence[int] = THRESHOLDS_PCT
) -> DataFrame:
    """Compute retention and risk tier counts for each confidence threshold in a single scan."""

    def aggregate_at_threshold(threshold_pct: int) -> Column:
        passing_score = F.when(
            is_confident(threshold_pct / 100), F.col("confidence_score")
        )
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count(passing_score).alias("kept"),
            F.avg(passing_score).alias("mean"),
        )

    per_path = elements.groupBy("path").agg(
        F.array(*map(aggregate_at_threshold, thresholds_pct)).alias("each")
    )
    # Placeholder rows make every threshold appear even for empty input, without affecting counts.
    placeholders = elements.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(thresholds_pct))).alias("threshold_pct")
    )
    has_clauses = F.col("kept") > 0
    threshold_stats = (
        per_path.select(F.inline("each"))
        .unionByName(placeholders, allowMissingColumns=True)
        .withColumn("tier", F.when(has_clauses, risk_tier("mean")))
    )
    return threshold_stats.groupBy("threshold_pct").agg(
        sum_or_zero("kept").alias("clauses"),
        F.count_if(has_clauses).alias("contracts"),
        F.count_if(~has_clauses).alias("lost_contracts"),
        *tier_counts(F.col("tier")),
    )


def quality_by_year(elements: DataFrame) -> DataFrame:
    """Count retained, null-text and invalid-score elements per filing year and element type."""
    score = F.col("confidence_score")
    valid_score = F.when(in_unit_range(score), score)
    flagged = elements.withColumn("no_text", F.isnull("content_text"))
    deduplicated = drop_copies(flagged, "element_id")
    year = F.when(F.col("path").contains("/"), F.substring_index("path", "/", 1))
    return deduplicated.groupBy(year.alias("filing_year"), "element_type").agg(
        F.count("*").alias("elements"),
        F.count_distinct("path").alias("documents"),
        F.count_if(is_confident()).alias("kept"),
        F.count_if("no_text").alias("null_text"),
        F.count_if(F.isnull(valid_score)).alias("invalid_scores"),
        F.avg(valid_score).alias("avg_confidence"),
    )


def quality_by_day(elements: DataFrame) -> DataFrame:
    """Count rows received, kept, dropped and failing each rule per UTC day. Supports streaming."""
    # Use days since the epoch so the result is independent of the session time zone.
    epoch_days = F.floor(F.unix_seconds("extracted_at") / _SECONDS_PER_DAY).cast("int")
    meets_threshold = is_confident()
    return elements.groupBy(F.date_from_unix_date(epoch_days).alias("day")).agg(
        F.count("*").alias("received"),
        F.count_if(meets_threshold).alias("kept"),
        F.count_if(~meets_threshold).alias("dropped"),
        *(
            F.count_if(meets_threshold & ~satisfies(condition)).alias(f"failed_{name}")
            for name, condition in SILVER_RULES.items()
        ),
    )


def score_quantiles(
    elements: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate the percentiles of finite scores per element type using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    scored = elements.where(is_finite(F.col("confidence_score")))
    quantiles = scored.groupBy("element_type").agg(
        F.count("*").alias("scored_rows"),
        F.percentile_approx(
            "confidence_score", probabilities, _QUANTILE_ACCURACY
        ).alias("scores"),
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "scores")
    return quantiles.select(
        "*", F.explode(by_percentile).alias("percentile", "score")
    ).select("element_type", "percentile", "scored_rows", "score")


def estimate_cardinality_by_law(silver: DataFrame) -> DataFrame:
    """Count clauses and estimate distinct contracts, parties and clause texts per governing law.

    A theta sketch retains the smallest hashes, so its estimate depends only on the set of values,
    not on their order or on duplicates.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.theta_sketch_agg(hashed, _SKETCH_LOG_SIZE).alias(column)

    def merge_sketches(column: str) -> Column:
        return F.theta_union_agg(column, _SKETCH_LOG_SIZE)

    law = F.coalesce("governing_law", F.lit(MISSING_PLACEHOLDER)).alias("governing_law")
    sketch_columns = ("path", "party_1_name", "party_2_name", "content_text")
    sketches = (
        silver.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy(law, "merger")
        .agg(F.count("*").alias("clauses"), *map(build_sketch, sketch_columns))
    )
    parties = F.theta_union(
        merge_sketches("party_1_name"), merge_sketches("party_2_name"), _SKETCH_LOG_SIZE
    )
    return sketches.groupBy("governing_law").agg(
        F.sum("clauses").alias("clauses"),
        F.theta_sketch_estimate(merge_sketches("path")).alias("contracts"),
        F.theta_sketch_estimate(parties).alias("parties"),
        F.theta_sketch_estimate(merge_sketches("content_text")).alias("wordings"),
    )


def find_lowest_confidence_clauses(
    elements: DataFrame, per_contract: int = 3
) -> DataFrame:
    """Return the lowest-scoring retained elements of each high- or medium-risk contract."""
    retained = elements.where(is_confident())
    order_by = ["confidence_score", "element_id"]
    tiers = retained.groupBy("path").agg(
        risk_tier(F.avg("confidence_score")).alias("risk_score")
    )

    # Select the lowest scores within each partition first, so only those texts are shuffled.
    # dense_rank prevents duplicates of one element from displacing the next.
    local_rank = F.dense_rank().over(
        Window.partitionBy("path", "task").orderBy(*order_by)
    )
    ranked = retained.withColumn("task", F.spark_partition_id()).withColumn(
        "in_task", local_rank
    )
    candidates = drop_copies(ranked.where(f"in_task <= {per_contract}"), "element_id")
    lowest = top_n_per_group(candidates, ["path"], order_by, per_contract, "review_no")
    return lowest.join(tiers.where("risk_score != 'LOW'"), "path").select(
        "path",
        "review_no",
        "risk_score",
        "element_id",
        "page_id",
        "content_text",
        "confidence_score",
    )
