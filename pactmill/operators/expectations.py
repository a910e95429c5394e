"""Data quality expectations: named SQL conditions for counting or filtering rows. Null fails."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pactmill.functions.columns import all_of, holds

Rules = Mapping[str, str]

# Silver rows that violate these rules are counted but not dropped.
SILVER_RULES: Rules = {
    "valid_confidence": "confidence_score BETWEEN 0 AND 1",
    "non_null_content": "content_text IS NOT NULL",
}

# Rows that violate these rules are dropped from the strict silver table.
STRICT_RULES: Rules = {"valid_confidence": "confidence_score >= 0.8"}

_COUNTS_SCHEMA = pa.schema(
    {"rule": pa.string(), "passed": pa.int64(), "failed": pa.int64()}
)


def satisfies(condition: str) -> Column:
    """Evaluate a rule's SQL condition, treating null as false."""
    return holds(F.expr(condition))


def count_expectations(df: DataFrame, rules: Rules = SILVER_RULES) -> DataFrame:
    """Return one row per rule with its ``passed`` and ``failed`` counts, computed in one scan."""
    return df.agg(_counts(rules)).select(F.inline("counts"))


class ExpectationCounter:
    """Collects pass and fail counts while ``self.rows`` is written, avoiding a second scan."""

    def __init__(self, df: DataFrame, rules: Rules = SILVER_RULES):
        self._observation = Observation()
        self.rows = df.observe(self._observation, _counts(rules))

    def counts(self) -> DataFrame:
        """Return the same result as ``count_expectations``. Call this after the write."""
        counts = [row.asDict() for row in self._observation.get["counts"]]
        table = pa.Table.from_pylist(counts, _COUNTS_SCHEMA)
        return self.rows.sparkSession.createDataFrame(table).coalesce(1)


def enforce_expectations(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid. Invalid rows list their violations in ``broken_rules``."""
    is_valid = all_of(map(satisfies, rules.values()))
    violations = [
        F.when(~satisfies(condition), name) for name, condition in rules.items()
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return df.where(is_valid), df.where(~is_valid).withColumn(
        "broken_rules", failed_rules
    )


def _counts(rules: Rules) -> Column:
    rule_counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(satisfies(condition)).alias("passed"),
            F.count_if(~satisfies(condition)).alias("failed"),
        )
        for name, condition in rules.items()
    ]
    return F.array(*rule_counts).alias("counts")
