"""Extraction quality reports and checks for documents dropped, split or merged between layers."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators import consistency, extraction_quality
from pactmill.operators.cleaning import (
    POSITION_COLUMNS,
    clean_elements,
    fill_confidence,
)
from pactmill.operators.expectations import count_expectations
from pactmill.operators.structure import find_page_gaps
from pactmill.sources.inputs import read_table


def expectation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that pass and fail each data quality rule."""
    return count_expectations(clean_elements(_read_elements(spark, data_dir)))


def fill_missing_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing confidence scores from readability, so those elements can reach silver."""
    return fill_confidence(_read_elements(spark, data_dir))


def confidence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained clauses, contracts and risk tiers at each threshold from 0.5 to 0.9."""
    return extraction_quality.sweep_thresholds(_read_elements(spark, data_dir))


def confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence percentiles per element type to show the distribution."""
    return extraction_quality.score_quantiles(_read_elements(spark, data_dir))


def extraction_quality_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extraction quality by filing year and element type, to spot formats needing tuning."""
    return extraction_quality.quality_by_year(_read_elements(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest-confidence clauses of each risky contract for manual review."""
    return extraction_quality.find_lowest_confidence_clauses(
        _read_elements(spark, data_dir)
    )


def page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page ranges that have no silver rows and therefore cannot be cited in answers."""
    return find_page_gaps(_read_elements(spark, data_dir))


def field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting law, party or type values among each contract's clauses."""
    return consistency.find_field_conflicts(
        clean_elements(_read_elements(spark, data_dir), POSITION_COLUMNS)
    )


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct files that gold counts as one contract because their names and fields match."""
    return consistency.find_name_collisions(
        clean_elements(_read_elements(spark, data_dir))
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each document across all layers and report the layer where processing stopped."""
    return consistency.reconcile_layers(
        read_table(spark, data_dir, "contract_files"),
        _read_elements(spark, data_dir),
        read_table(spark, data_dir, "contract_register"),
        read_table(spark, data_dir, "clause_index"),
    )


def _read_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_elements")
