"""Jobs that process raw files. Unreadable files are quarantined instead of failing the job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.learning import clause_types
from pactmill.operators import extraction, layout, model_extraction
from pactmill.operators.chunks import clause_chunks, build_line_chunks
from pactmill.operators.files import (
    USABLE_FORMATS,
    Decoder,
    decode_once,
    format_rejection_reason,
    page_texts,
    rejected_files,
    has_pdf_header,
    triage_files,
)
from pactmill.operators.insights import contract_insights
from pactmill.parallelism import ensure_parallelism, run_concurrently
from pactmill.plans.layers import refresh_silver
from pactmill.sources import pdf, tables
from pactmill.sources.catalog import TableSpec
from pactmill.sources.decoders import read_any_format
from pactmill.sources.schemas import FIELDS
from pactmill.sources.scratch import checkpoint
from pactmill.sources.warehouse import Warehouse


def triage_and_quarantine_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Detect each file's format and quarantine empty, corrupt and unreadable files."""
    triaged = warehouse.replace(tables.FILE_FORMATS, triage_files(files))
    unusable = triaged.where(~F.col("format").isin(*USABLE_FORMATS))
    rejected = rejected_files(unusable.withColumn("reason", format_rejection_reason()))
    warehouse.replace(tables.get_quarantine_table(tables.FILE_FORMATS), rejected)
    return triaged


def decode_pdfs(
    files: DataFrame, warehouse: Warehouse, decoder: Decoder = pdf.read_pages
) -> DataFrame:
    """Decode PDFs and overwrite the PDF pages table."""
    documents = decode_once(files.where(has_pdf_header()), decoder)
    return _publish(warehouse, tables.PDF_PAGES, page_texts(documents), documents)


def recover_reading_order(
    files: DataFrame, warehouse: Warehouse, recogniser: layout.Recogniser | None = None
) -> DataFrame:
    """Overwrite the table of PDF pages in reading order, using ``recogniser`` to OCR scans."""
    positioned_text = checkpoint(
        layout.locate_text(ensure_parallelism(files), recogniser)
    )
    return _publish(
        warehouse,
        tables.ORDERED_PAGES,
        layout.sort_in_reading_order(positioned_text),
        positioned_text,
    )


def extract_elements(
    files: DataFrame, warehouse: Warehouse, decoder: Decoder | None = None
) -> DataFrame:
    """Overwrite the scored elements table, from which silver and the index can be built.

    Files other than UTF-8 text require a ``decoder``.
    """
    documents = decode_once(files, decoder)
    elements = extraction.as_contract_elements(
        extraction.split_elements(documents), "element_no"
    )
    return _publish(warehouse, tables.FILE_ELEMENTS, elements, documents)


def extract_clauses_with_model(
    files: DataFrame,
    warehouse: Warehouse,
    model: model_extraction.TextModel,
    decoder: Decoder | None = read_any_format,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Extract clauses with a language model and overwrite the model clauses table.

    Replies and failures are persisted first, so the model is called only once per excerpt.
    ``parallel_calls`` sets the number of tasks that call the model concurrently.
    """
    documents = decode_once(files, decoder)
    lines = extraction.body_lines(documents)
    replies = model_extraction.run_model_on_excerpts(lines, model, parallel_calls)
    parsed_replies = model_extraction.parse_replies(replies)
    parsed_replies = _publish(
        warehouse, tables.EXCERPT_REPLIES, parsed_replies, documents
    )
    clauses = model_extraction.assemble_clauses(lines, parsed_replies)
    return warehouse.replace(tables.MODEL_CLAUSES, clauses)


def extract_clauses_with_classifier(
    files: DataFrame,
    warehouse: Warehouse,
    classifier: DataFrame,
    decoder: Decoder | None = read_any_format,
) -> DataFrame:
    """Overwrite the model clauses table using a ``clause_types.train`` classifier, without an LLM.

    Clauses are split on their numbering and fields are extracted by pattern matching. The
    classifier predicts the clause type, and its probability becomes the confidence score.
    """
    documents = decode_once(files, decoder)
    fields = extraction.extract_fields(documents)
    clauses = extraction.rejoin_clauses(documents).join(fields, "path")
    classified = clause_types.classify(clauses, classifier, "clause_text").selectExpr(
        *clauses.drop(*FIELDS).columns,
        "predicted_type AS clause_type",
        "probability AS confidence_score",
        *FIELDS,
    )
    return _publish(warehouse, tables.MODEL_CLAUSES, classified, documents)


def refresh_from_files(
    files: DataFrame,
    warehouse: Warehouse,
    decoder: Decoder | None = None,
    layers: tables.UploadTables = tables.TEXT_UPLOADS,
) -> DataFrame:
    """Rebuild the bronze, silver and gold tables from ``files``, and return gold."""
    documents = decode_once(warehouse.replace(layers.files, files), decoder)
    silver, _ = run_concurrently(
        warehouse.spark,
        partial(
            refresh_silver,
            extraction.split_elements(documents),
            warehouse,
            layers.lines,
        ),
        partial(
            warehouse.replace,
            tables.get_quarantine_table(layers.lines),
            rejected_files(documents),
        ),
    )
    return warehouse.replace(
        layers.insights, contract_insights(silver).drop("clause_types")
    )


def store_text_chunks(
    files: DataFrame, warehouse: Warehouse, decoder: Decoder | None = None
) -> DataFrame:
    """Overwrite the table of high-confidence lines used for keyword search without a model."""
    documents = decode_once(files, decoder)
    return _publish(
        warehouse, tables.TEXT_CHUNKS, build_line_chunks(documents), documents
    )


def store_clause_chunks(documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the table of full clauses from decoded documents, used as sources for answers."""
    return _publish(
        warehouse, tables.CLAUSE_CHUNKS, clause_chunks(documents), documents
    )


def _publish(
    warehouse: Warehouse, table: TableSpec, df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Overwrite ``table`` with ``df`` and its quarantine with files rejected in ``source_df``."""
    outputs = {table: df, tables.get_quarantine_table(table): rejected_files(source_df)}
    return warehouse.replace_all(outputs)[0]
