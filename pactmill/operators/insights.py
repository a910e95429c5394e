"""Aggregate silver rows into gold insights and the per-contract register."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import all_of, holds
from pactmill.functions.scores import risk_tier
from pactmill.functions.text import base_name
from pactmill.sources.schemas import FIELDS

# Gold does not group by path: files with the same name and fields share a row, and a file with
# varying fields produces several rows. The register has exactly one row per path.
INSIGHT_KEY = ("document_name", *FIELDS)

REGISTER_COLUMNS = (
    "path",
    "filename",
    "contract_type",
    "extracted_fields",
    "total_elements",
    "avg_confidence",
)

# Smaller differences between means are floating-point error caused by summation order.
_SUMMATION_TOLERANCE = 1e-12


def aggregate_elements(silver: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates of silver rows per gold key and element type."""
    return silver.groupBy(*INSIGHT_KEY, "element_type").agg(
        F.count("*").alias("clauses"),
        F.sum("confidence_score").alias("score_sum"),
        F.max(F.length("content_text")).alias("longest"),
    )


def roll_up(partial_aggregates: DataFrame, list_types: bool = True) -> DataFrame:
    """Roll up partial aggregates, one per key and element type, into one gold row per key.

    ``clause_types`` repeats each element type once per clause. It is expanded from the counts
    after the shuffle, so even the largest contract shuffles only a few rows. If ``list_types`` is
    false, it is a map from type to count instead, whose size does not grow with the contract.
    """
    type_stats = F.struct("element_type", "clauses", "score_sum", "longest")
    grouped = partial_aggregates.groupBy(*INSIGHT_KEY).agg(
        F.sum("clauses").alias("total_clauses"),
        (F.sum("score_sum") / F.sum("clauses")).alias("avg_confidence"),
        F.max("longest").alias("longest_clause_chars"),
        F.sort_array(F.collect_list(type_stats)).alias("tallies"),
    )
    non_null_sql = "filter(tallies, t -> t.element_type IS NOT NULL)"
    type_list_sql = f"flatten(transform({non_null_sql}, t -> array_repeat(t.element_type, int(t.clauses))))"
    type_counts_sql = (
        f"map_from_entries(transform({non_null_sql}, t -> (t.element_type, t.clauses)))"
    )
    return grouped.select(
        *INSIGHT_KEY,
        "total_clauses",
        "avg_confidence",
        F.expr(type_list_sql if list_types else type_counts_sql).alias("clause_types"),
        "longest_clause_chars",
        risk_tier("avg_confidence").alias("risk_score"),
    )


def merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of silver rows by gold key and element type."""
    return partial_aggregates.groupBy(*INSIGHT_KEY, "element_type").agg(
        F.sum("clauses").alias("clauses"),
        F.sum("score_sum").alias("score_sum"),
        F.max("longest").alias("longest"),
    )


def contract_insights(
    silver: DataFrame, processed_at: datetime | None = None, list_types: bool = True
) -> DataFrame:
    """Build the gold table. ``processed_at`` defaults to the current timestamp."""
    timestamp = F.current_timestamp() if processed_at is None else F.lit(processed_at)
    return roll_up(aggregate_elements(silver), list_types).withColumn(
        "processed_at", timestamp
    )


def summarise_contracts(silver: DataFrame) -> DataFrame:
    """Return one row per path in the register schema, plus ``risk_score``.

    Each field takes its most frequent non-null value, or the smallest on a tie. Frequencies are
    computed by grouping, so no task ever holds all the rows or values of a contract.
    """
    combination_counts = silver.groupBy("path", *FIELDS).agg(
        F.count("*").alias("votes"), F.sum("confidence_score").alias("score_sum")
    )
    value_counts = (
        combination_counts.unpivot(
            ["path", "votes", "score_sum"], list(FIELDS), "field", "value"
        )
        .groupBy("path", "field", "value")
        .agg(F.sum("votes").alias("votes"), F.sum("score_sum").alias("score_sum"))
    )
    # Every row is counted once per field, so summing over any single field gives the totals.
    field_filter = f"FILTER (WHERE field = '{FIELDS[0]}')"
    contracts = value_counts.groupBy("path").agg(
        F.expr(f"sum(votes) {field_filter} AS total_elements"),
        F.expr(
            f"sum(score_sum) {field_filter} / sum(votes) {field_filter} AS avg_confidence"
        ),
        *(
            most_frequent_value(F.expr(f"if(field = '{name}', value, NULL)")).alias(
                name
            )
            for name in FIELDS
        ),
    )
    return contracts.withColumns(
        {"filename": base_name("path"), "extracted_fields": F.struct(*FIELDS)}
    ).select(*REGISTER_COLUMNS, risk_tier("avg_confidence").alias("risk_score"))


def most_frequent_value(value: Column) -> Column:
    """Aggregate to the non-null value with the highest ``votes`` count (smallest value on ties)."""
    sort_key = F.struct(-F.col("votes"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def flatten_register(register: DataFrame) -> DataFrame:
    """Flatten governing law and parties into top-level columns, keeping extra columns last."""
    return register.select(
        "path",
        "filename",
        "extracted_fields.governing_law",
        "extracted_fields.party_1_name",
        "extracted_fields.party_2_name",
        "contract_type",
        "total_elements",
        "avg_confidence",
        *(name for name in register.columns if name not in REGISTER_COLUMNS),
    )


def merge_contracts(updates: DataFrame, register: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the register, adding an ``action``: inserted, updated or kept."""
    source, target = (
        df.select("path", F.struct(*REGISTER_COLUMNS).alias(side))
        for side, df in (("new", updates), ("old", register))
    )
    exact_columns = [name for name in REGISTER_COLUMNS if name != "avg_confidence"]
    confidence_diff = F.abs(F.col("new.avg_confidence") - F.col("old.avg_confidence"))
    columns_match = all_of(
        F.equal_null(f"new.{name}", f"old.{name}") for name in exact_columns
    )
    keep_existing = F.isnull("new") | (
        columns_match & holds(confidence_diff < _SUMMATION_TOLERANCE)
    )
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    merged = F.when(keep_existing, F.col("old")).otherwise(F.col("new")).alias("merged")
    joined = source.join(target, "path", "full")
    return joined.select(merged, action.alias("action")).select("merged.*", "action")
