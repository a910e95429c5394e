"""Transform extracted elements into silver rows. Text is never trimmed or normalised here."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.scores import MIN_CONFIDENCE, is_confident
from pactmill.functions.text import base_name, is_non_empty, readable_char_ratio
from pactmill.scale.ordering import drop_copies
from pactmill.sources.schemas import FIELDS

# Columns that locate a silver row within its document.
POSITION_COLUMNS = ("element_id", "page_id")


def flatten_elements(
    elements: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``extra_columns`` followed by the flattened silver columns for every element."""
    return elements.select(
        *extra_columns,
        "path",
        base_name("path").alias("document_name"),
        "element_type",
        "content_text",
        "confidence_score",
        *(F.expr(f"string(extracted_fields.{name}) AS {name}") for name in FIELDS),
    )


def clean_elements(
    elements: DataFrame,
    extra_columns: Sequence[str] = (),
    threshold: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return silver rows: flattened elements whose confidence is strictly above the threshold."""
    return flatten_elements(elements.where(is_confident(threshold)), extra_columns)


def fill_confidence(elements: DataFrame) -> DataFrame:
    """Return each element's confidence, imputing missing scores from the readable character ratio.

    ``rescued`` flags elements that would qualify for silver only because of the imputed score.
    """
    score_source = (
        F.when(F.isnotnull("confidence_score"), "extractor")
        .when(is_non_empty("content_text"), "text")
        .otherwise("none")
    )
    scored = elements.select(
        "element_id",
        F.coalesce("confidence_score", readable_char_ratio("content_text")).alias(
            "confidence_score"
        ),
        score_source.alias("score_source"),
    )
    passes_after_imputation = (F.col("score_source") == "text") & is_confident()
    return drop_copies(scored, "element_id").withColumn(
        "rescued", passes_after_imputation
    )
