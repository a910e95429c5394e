"""Clause analysis jobs: classification, section outlines, and standard and unusual wording."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators import clauses
from pactmill.operators.structure import outline_sections
from pactmill.parallelism import ensure_parallelism
from pactmill.sources.inputs import read_table


def classify_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each element with the clause type of the first phrase rule that it matches."""
    return clauses.classify_elements(
        ensure_parallelism(_read_elements(spark, data_dir)),
        _read_rules(spark, data_dir),
    )


def clause_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which clause types are present in or missing from each contract."""
    return clauses.compute_clause_coverage(
        ensure_parallelism(_read_elements(spark, data_dir)),
        _read_rules(spark, data_dir),
    )


def clause_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the phrase rules against manual labels, per clause type."""
    labels = read_table(spark, data_dir, "clause_labels")
    return clauses.score_rules(
        _read_elements(spark, data_dir), _read_rules(spark, data_dir), labels
    )


def section_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each contract's table of contents, with the page range of every section."""
    return outline_sections(_read_elements(spark, data_dir))


def standard_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 clause texts by contract count, to seed a clause library."""
    return clauses.find_most_common_texts(_read_elements(spark, data_dir))


def unusual_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 outliers per clause type, by distance from the type's typical wording."""
    index = read_table(spark, data_dir, "clause_index")
    return clauses.find_unusual_clauses(index, _read_rules(spark, data_dir))


def _read_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_elements")


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clause_rules")
