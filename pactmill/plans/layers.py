"""Jobs that refresh the bronze, silver and gold layers and the contract register."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import sum_or_zero
from pactmill.functions.text import base_name
from pactmill.operators import insights
from pactmill.operators.cleaning import (
    POSITION_COLUMNS,
    clean_elements,
    flatten_elements,
)
from pactmill.operators.expectations import (
    STRICT_RULES,
    ExpectationCounter,
    Rules,
    enforce_expectations,
)
from pactmill.parallelism import run_concurrently
from pactmill.sources import tables
from pactmill.sources.catalog import TableSpec
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.bronze import start_bronze_ingest


def refresh_silver(
    elements: DataFrame, warehouse: Warehouse, table: TableSpec = tables.SILVER_ELEMENTS
) -> DataFrame:
    """Overwrite a silver table and record how many rows pass each data quality rule."""
    counter = ExpectationCounter(clean_elements(elements))
    silver = warehouse.replace(table, counter.rows)
    warehouse.replace(tables.get_rule_counts_table(table), counter.counts())
    return silver


def refresh_strict_silver(
    elements: DataFrame, warehouse: Warehouse, rules: Rules = STRICT_RULES
) -> DataFrame:
    """Overwrite the strict silver table and quarantine rows that fail any rule."""
    valid, invalid = enforce_expectations(
        flatten_elements(elements, POSITION_COLUMNS), rules
    )
    strict_silver, _ = warehouse.replace_all(
        {
            tables.STRICT_ELEMENTS: valid,
            tables.get_quarantine_table(tables.STRICT_ELEMENTS): invalid,
        }
    )
    return strict_silver


def refresh_gold(
    silver: DataFrame, warehouse: Warehouse, list_types: bool = True
) -> DataFrame:
    """Overwrite the gold table. See ``insights.roll_up`` for ``list_types``."""
    gold = insights.contract_insights(silver, list_types=list_types)
    return warehouse.replace(tables.GOLD_INSIGHTS, gold)


def refresh_layers(
    file_stream: DataFrame,
    elements: DataFrame,
    warehouse: Warehouse,
    list_types: bool = True,
) -> DataFrame:
    """Ingest new files into bronze, rebuild silver and then gold, and summarise all three.

    Each step is idempotent, so rerunning an interrupted job creates no duplicates.
    """
    start_bronze_ingest(file_stream, warehouse).awaitTermination()
    refresh_gold(refresh_silver(elements, warehouse), warehouse, list_types)
    return describe_layers(warehouse)


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return metadata and counts for each layer. ``clauses`` must match between silver and gold."""

    def describe_layer(
        table: TableSpec, document_name: Column, clause_count: Column
    ) -> DataFrame:
        df = warehouse.spark.table(warehouse.register(table))
        metadata = warehouse.database.describe(table)
        return df.agg(
            F.lit(metadata.quality).alias("quality"),
            F.lit(metadata.name).alias("table_name"),
            F.lit(metadata.comment).alias("comment"),
            F.count("*").alias("row_count"),
            F.count_distinct(document_name).alias("document_names"),
            clause_count.cast("long").alias("clauses"),
        )

    name_col = F.col("document_name")
    summaries = run_concurrently(
        warehouse.spark,
        partial(describe_layer, tables.BRONZE_FILES, base_name("path"), F.lit(None)),
        partial(describe_layer, tables.SILVER_ELEMENTS, name_col, F.count("*")),
        partial(
            describe_layer, tables.GOLD_INSIGHTS, name_col, sum_or_zero("total_clauses")
        ),
    )
    return reduce(DataFrame.union, summaries)


def refresh_contract_summary(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the per-contract summary table used by the reports."""
    return warehouse.replace(
        tables.CONTRACT_SUMMARY, insights.summarise_contracts(silver)
    )


def merge_into_register(
    silver: DataFrame, register: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert newly extracted contracts into the stored register, seeded from ``register``.

    The register is replaced atomically. Returns the merged table with each row's ``action``:
    inserted, updated or kept.
    """
    existing = warehouse.read(tables.CONTRACT_REGISTER, otherwise=register)
    merged = insights.merge_contracts(insights.summarise_contracts(silver), existing)
    merged = warehouse.replace(tables.REGISTER_MERGE, merged)
    warehouse.replace(tables.CONTRACT_REGISTER, merged.drop("action"))
    return merged
