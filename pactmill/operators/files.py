"""Format detection, duplicate detection and page decoding for landed files.

File bytes are always reduced in the task that reads them; they never enter a keyed shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.guarded import safe_call
from pactmill.parallelism import ensure_parallelism
from pactmill.scale.joins import find_rows_with_duplicate_keys
from pactmill.sources import pdf
from pactmill.sources.scratch import stage

# Decodes a file's bytes into one string per page, or raises on failure.
Decoder = Callable[[bytes], list[str]]

USABLE_FORMATS = ("text", "pdf")

_PDF_TAIL_BYTES = 1024
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def has_pdf_header() -> Column:
    """Check whether ``content`` starts with the PDF header."""
    return F.startswith("content", F.lit(pdf.HEADER_MARKER))


def file_format() -> Column:
    """Classify ``content`` as empty, pdf, damaged_pdf (truncated), text or unreadable."""
    tail = F.substring("content", -_PDF_TAIL_BYTES, _PDF_TAIL_BYTES)
    return (
        F.when(F.length("content") == 0, "empty")
        .when(has_pdf_header() & F.contains(tail, F.lit(pdf.EOF_MARKER)), "pdf")
        .when(has_pdf_header(), "damaged_pdf")
        .when(F.is_valid_utf8(F.col("content").cast("string")), "text")
        .otherwise("unreadable")
    )


def triage_files(files: DataFrame) -> DataFrame:
    """Return each file's format and size, flagging an incorrect or missing ``.pdf`` extension."""
    return files.select(
        "path",
        file_format().alias("format"),
        F.length("content").cast("long").alias("size_bytes"),
        (F.col("path").rlike(r"(?i)\.pdf\z") != has_pdf_header()).alias("misnamed"),
    )


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its SHA-256 hex digest."""
    return files.withColumn("content_sha256", F.sha2("content", 256)).drop("content")


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier upload, with the earliest copy's path."""
    with_size = files.select(
        "path",
        "modification_time",
        "content",
        F.length("content").cast("long").alias("size_bytes"),
    )
    original_path = F.min(F.struct("modification_time", "path"))["path"].alias(
        "original_path"
    )
    fingerprints = fingerprint_files(with_size.where("size_bytes > 0"))
    return (
        find_rows_with_duplicate_keys(fingerprints, ["content_sha256"], original_path)
        .where("path != original_path")
        .selectExpr("path", "original_path", "group_size AS copies", "size_bytes")
    )


def decode_files(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Decode each file into ``path``, ``format`` and either ``pages`` or a failure ``reason``.

    UTF-8 text, with form feeds between pages, is decoded natively by Spark. Complete PDFs and
    other binary content are passed to ``decoder`` if one is provided.
    """
    triaged = files.select("path", file_format().alias("format"), "content")
    text = F.col("content").cast("string")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    pages = F.when(F.col("format") == "text", F.split(text, "\f"))
    reason = format_rejection_reason()
    if decoder is not None:

        def decode_if_not_null(content: bytes | None) -> list[str]:
            return [] if content is None else decoder(content)

        # The files are read once, and only the bytes that the decoder needs leave the JVM.
        needs_decoder = F.col("format").isin("pdf", "unreadable")
        content = F.when(needs_decoder, F.col("content"))
        outcome = safe_call(decode_if_not_null, "array<string>", content)
        triaged = triaged.withColumn("outcome", outcome)
        pages = pages.when(needs_decoder, F.col("outcome.result"))
        reason = F.when(needs_decoder, F.col("outcome.error")).otherwise(reason)
    return triaged.select(
        "path", "format", pages.alias("pages"), reason.alias("reason")
    )


def decode_once(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Decode a fresh scan, staging any decoder output so repeated reads do not recompute it."""
    documents = decode_files(ensure_parallelism(files), decoder)
    return documents if decoder is None else stage(documents)


def format_rejection_reason() -> Column:
    """Return the reason a ``format`` cannot be read as plain text, or null if it can."""
    format_col = F.col("format")
    return (
        F.when(format_col == "empty", "the file has no bytes")
        .when(format_col == "damaged_pdf", "the PDF is cut off")
        .when(format_col == "pdf", "no decoder was given for PDFs")
        .when(format_col == "unreadable", "the bytes are not valid UTF-8")
    )


def rejected_files(documents: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the reason."""
    return documents.where("reason IS NOT NULL").select("path", "format", "reason")


def files_without_clauses(documents: DataFrame, clauses: DataFrame) -> DataFrame:
    """Return files with no matching path in ``clauses``, with a ``reason`` and a ``status``.

    The status is ``unreadable`` if the bytes could not be decoded, and ``no_clauses`` otherwise.
    """
    return documents.join(
        clauses.select("path").distinct(), "path", "left_anti"
    ).selectExpr(
        "path",
        "format",
        "coalesce(reason, 'it holds no legible line') AS reason",
        "if(reason IS NULL OR format = 'empty', 'no_clauses', 'unreadable') AS status",
    )


def page_texts(documents: DataFrame) -> DataFrame:
    """Return one row per decoded page. Pages without text are assumed to be scans needing OCR."""
    return documents.select(
        "path", F.posexplode("pages").alias("index", "page_text")
    ).selectExpr(
        "path", "index + 1 AS page_id", "page_text", "page_text = '' AS needs_ocr"
    )
