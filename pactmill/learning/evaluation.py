"""Accuracy metric shared by all models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import sum_or_zero


def accuracy(
    predictions: DataFrame, is_correct: Column, weight: Column | None = None
) -> DataFrame:
    """Return one row with ``tested``, ``correct`` and ``accuracy`` (null for empty input)."""
    weight = F.lit(1) if weight is None else weight
    return predictions.agg(
        sum_or_zero(weight).alias("tested"),
        sum_or_zero(F.when(is_correct, weight)).alias("correct"),
    ).withColumn("accuracy", F.try_divide("correct", "tested"))
