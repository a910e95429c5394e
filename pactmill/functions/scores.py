"""Expressions for extraction confidence scores and the risk tiers derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive minimum score for keeping an element, and mean-score thresholds for the risk tiers.
MIN_CONFIDENCE = 0.5
HIGH_RISK_BELOW = 0.7
MEDIUM_RISK_BELOW = 0.85
RISK_TIERS = ("HIGH", "MEDIUM", "LOW")


def is_confident(threshold: float = MIN_CONFIDENCE) -> Column:
    """Return whether ``confidence_score`` exceeds the threshold: false for null, true for NaN."""
    score = F.col("confidence_score")
    # Parquet statistics exclude NaN, so a plain comparison could prune row groups containing it.
    return score.isNotNull() & ((score > threshold) | F.isnan(score))


def in_unit_range(score: Column) -> Column:
    """Return whether the score is in [0, 1]. Null and NaN return false."""
    return score.isNotNull() & score.between(0, 1)


def risk_tier(
    mean_confidence: Column | str,
    high_below: float = HIGH_RISK_BELOW,
    medium_below: float = MEDIUM_RISK_BELOW,
) -> Column:
    """Classify a contract's extraction risk (not legal risk) as HIGH, MEDIUM or LOW.

    The mean is rounded to 9 decimals first, because three scores of 0.7 average to
    0.6999999999999998. A null or NaN mean is LOW.
    """
    mean = F.round(mean_confidence, 9)
    return (
        F.when(mean < high_below, "HIGH")
        .when(mean < medium_below, "MEDIUM")
        .otherwise("LOW")
    )


def tier_counts(tier: Column) -> list[Column]:
    """Return the ``high_risk``, ``medium_risk`` and ``low_risk`` count aggregates."""
    return [
        F.count_if(tier == name).alias(f"{name.lower()}_risk") for name in RISK_TIERS
    ]


def as_percent(fraction: Column) -> Column:
    """Convert a fraction to a percentage with one decimal, rounding half away from zero."""
    return F.round(fraction * 100, 1)


def distance_to_similarity(distance: Column) -> Column:
    """Return ``max(1 - distance, 0)``, with no upper bound. Null maps to 1 and NaN to 0."""
    similarity = 1 - F.coalesce(distance, F.lit(0.0))
    return F.greatest(F.nanvl(similarity, F.lit(0.0)), F.lit(0.0))
