"""Jobs that train models on the portfolio and its manual labels."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.learning.calibration import recalibrate_tiers
from pactmill.operators.cleaning import clean_elements
from pactmill.plans import models
from pactmill.sources.inputs import read_checked_table
from pactmill.sources.warehouse import Warehouse


def learn_clause_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a clause type classifier on the labels and apply the saved model to every element."""
    return models.train_clause_types(
        *_read_elements_and_labels(spark, data_dir), Warehouse(spark, target)
    )


def learn_contract_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each contract's type from its text, to impute unknown types and flag suspect ones."""
    elements = read_checked_table(spark, data_dir, "contract_elements")
    return models.train_contract_types(elements, Warehouse(spark, target))


def calibrate_confidence(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a calibration curve that maps reported confidence to observed extraction accuracy."""
    return models.train_calibration(
        *_read_elements_and_labels(spark, data_dir), Warehouse(spark, target)
    )


def calibrated_risk_tiers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report which risk flags would change with calibrated confidence scores."""
    silver = clean_elements(read_checked_table(spark, data_dir, "contract_elements"))
    return recalibrate_tiers(silver, calibrate_confidence(spark, data_dir, target))


def learn_clause_embedder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train an embedding model on the portfolio's clauses, for search without a hosted model."""
    return models.train_embedder(
        *_read_elements_and_labels(spark, data_dir), Warehouse(spark, target)
    )


def _read_elements_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the contract elements and their clause labels."""
    elements = read_checked_table(spark, data_dir, "contract_elements")
    return elements, read_checked_table(spark, data_dir, "clause_labels")
