"""Jobs that detect raw file formats and extract pages, elements, clauses and fields."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.learning import clause_types
from pactmill.operators import extraction
from pactmill.operators.files import Decoder, decode_once, find_duplicate_uploads
from pactmill.operators.layout import Recogniser
from pactmill.operators.model_extraction import TextModel
from pactmill.plans import documents
from pactmill.sources import tables
from pactmill.sources.decoders import read_any_format
from pactmill.sources.inputs import read_checked_table
from pactmill.sources.scratch import stage
from pactmill.sources.warehouse import Warehouse


def file_triage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect formats from file content, flag mismatched names and quarantine unusable files."""
    return documents.triage_and_quarantine_files(
        _files(spark, data_dir), Warehouse(spark, target)
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier uploads, which would double-count contracts."""
    return find_duplicate_uploads(_files(spark, data_dir))


def pdf_page_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract the text of each PDF page and flag pages without text."""
    return documents.decode_pdfs(_files(spark, data_dir), Warehouse(spark, target))


def pdf_reading_order(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    recogniser: Recogniser | None = None,
) -> DataFrame:
    """Extract PDF pages in reading order; OCR scans if given a recogniser, otherwise flag them."""
    files = _files(spark, data_dir)
    return documents.recover_reading_order(files, Warehouse(spark, target), recogniser)


def files_to_elements(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Split readable files into lines with a page, a layout label and a confidence score."""
    elements = documents.extract_elements(
        _files(spark, data_dir), Warehouse(spark, target), decoder
    )
    return elements.select(
        "path",
        "element_no",
        "page_id",
        "element_type",
        "content_text",
        "confidence_score",
    )


def extract_contract_fields(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Extract the governing law, both parties and the contract type from each readable file."""
    return extraction.extract_fields(decode_once(_files(spark, data_dir), decoder))


def rejoin_wrapped_clauses(
    spark: SparkSession, data_dir: str, decoder: Decoder | None = None
) -> DataFrame:
    """Reassemble numbered clauses from hard-wrapped lines, including across page breaks."""
    return extraction.rejoin_clauses(decode_once(_files(spark, data_dir), decoder))


def model_clause_extraction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: TextModel | None = None,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Extract clauses, types and fields with an LLM if given, otherwise a trained classifier."""
    files = _files(spark, data_dir)
    warehouse = Warehouse(spark, target)
    if model is not None:
        return documents.extract_clauses_with_model(
            files, warehouse, model, parallel_calls=parallel_calls
        )
    classifier = clause_types.train(
        read_checked_table(spark, data_dir, "contract_elements"),
        read_checked_table(spark, data_dir, "clause_labels"),
    )
    return documents.extract_clauses_with_classifier(
        files, warehouse, stage(classifier)
    )


def files_to_insights(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Process raw files through bronze and silver into the gold table in one job."""
    gold = documents.refresh_from_files(
        _files(spark, data_dir), Warehouse(spark, target), decoder
    )
    return gold.drop("processed_at")


def all_files_to_insights(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process raw files into the gold table, including PDFs and legacy text encodings."""
    files = _files(spark, data_dir)
    warehouse = Warehouse(spark, target)
    gold = documents.refresh_from_files(
        files, warehouse, read_any_format, tables.ALL_UPLOADS
    )
    return gold.drop("processed_at")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_checked_table(spark, data_dir, "contract_files")
