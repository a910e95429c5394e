"""Calibrate extractor confidence scores to the probability that an extraction is correct."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactmill.functions.scores import in_unit_range, risk_tier
from pactmill.scale.joins import skew_join
from pactmill.sources.scratch import checkpoint, stage

# Number of equal-width buckets used to join scores to the calibration step function.
_SCORE_BUCKETS = 4_096


def fit_calibration(elements: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``labels`` and ``correct`` counts and the isotonic fit for each labelled score.

    Held-out labels are excluded. ``calibrated`` is non-decreasing in the score.
    """
    label_counts = (
        labels.where("NOT holdout AND is_correct IS NOT NULL")
        .groupBy("element_id")
        .agg(F.count("*").alias("labels"), F.count_if("is_correct").alias("correct"))
    )
    scores = (
        elements.where(in_unit_range(F.col("confidence_score")))
        .groupBy("element_id")
        .agg(F.max("confidence_score").alias("confidence_score"))
    )
    score_stats = checkpoint(
        scores.join(label_counts, "element_id")
        .groupBy("confidence_score")
        .agg(F.sum("labels").alias("labels"), F.sum("correct").alias("correct"))
        .withColumn("share", F.col("correct") / F.col("labels"))
    )
    if score_stats.isEmpty():
        return score_stats.withColumnRenamed("share", "calibrated")
    regression = IsotonicRegression(
        featuresCol="confidence_score",
        labelCol="share",
        weightCol="labels",
        predictionCol="calibrated",
    )
    return regression.fit(score_stats).transform(score_stats).drop("share")


def with_calibrated_confidence(elements: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``calibrated``, the fitted value of the nearest labelled score at or below each score.

    Scores below every labelled score get the lowest fitted value. The result is null if the score
    is outside [0, 1] or the mapping is empty.
    """
    score = F.col("confidence_score")
    score_bucket = F.when(in_unit_range(score), F.floor(score * _SCORE_BUCKETS)).alias(
        "_range"
    )
    breakpoints = mapping.groupBy("calibrated").agg(
        F.min(score).alias("confidence_score")
    )
    steps = breakpoints.groupBy(score_bucket).agg(
        F.collect_list(F.struct("*")).alias("_steps")
    )
    # The fit is non-decreasing, so each bucket starts at the maximum of the preceding buckets.
    bucket_window = Window.orderBy("_range")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_value = F.coalesce(
        F.max(F.array_max("_steps.calibrated")).over(preceding_window),
        F.min(F.array_min("_steps.calibrated")).over(full_window),
    )
    buckets = (
        mapping.sparkSession.range(_SCORE_BUCKETS + 1)
        .toDF("_range")
        .join(steps, "_range", "left")
    )
    buckets = stage(buckets.withColumn("_entry_level", start_value))

    steps_at_or_below = F.filter(
        "_steps", lambda step: step["confidence_score"] <= score
    )
    calibrated = F.greatest(
        "_entry_level", F.array_max(steps_at_or_below["calibrated"])
    )
    joined = skew_join(
        elements.withColumn("_range", score_bucket), buckets, ["_range"], "left"
    )
    return joined.withColumn("calibrated", calibrated).drop(*buckets.columns)


def recalibrate_tiers(silver: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each contract's raw and calibrated risk tiers and its expected error count."""
    contracts = (
        with_calibrated_confidence(silver, mapping)
        .groupBy("path")
        .agg(
            F.count("*").alias("clauses"),
            risk_tier(F.avg("confidence_score")).alias("risk_score"),
            F.avg("calibrated").alias("calibrated_confidence"),
            F.sum(1 - F.col("calibrated")).alias("expected_errors"),
        )
    )
    tier = F.when(
        F.isnotnull("calibrated_confidence"), risk_tier("calibrated_confidence")
    )
    return contracts.withColumn("calibrated_risk", tier)
