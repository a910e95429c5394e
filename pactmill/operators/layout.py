"""Reconstruct the reading order of PDF pages that are scanned, multi-column or drawn out of order."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactmill.functions.guarded import safe_call
from pactmill.operators.files import file_format, has_pdf_header
from pactmill.sources.pdf import TextRun, read_text_runs

# An OCR engine: takes PDF bytes and a 1-based page number, and returns the recognised text runs.
Recogniser = Callable[[bytes, int], list[TextRun]]

_PAGES_TYPE = """array<struct<
    source: string, error: string,
    runs: array<struct<x: double, y: double, height: double, text: string>>>>"""

# Distances in multiples of the text height.
_BAND_GAP = 2.0
_COLUMN_GAP = 2.0
_LINE_GAP = 0.5
_CHARACTER_WIDTH = 0.5


def locate_text(files: DataFrame, recogniser: Recogniser | None = None) -> DataFrame:
    """Return each PDF's ``pages`` of positioned text, or the ``reason`` it cannot be read.

    A page's ``source`` is ``text_layer`` if it has embedded text. Other pages are sent to the
    recogniser and marked ``ocr`` or ``ocr_failed``; without one they are marked ``needs_ocr``.
    """
    outcome = safe_call(partial(_extract_pages, recogniser), _PAGES_TYPE, "content")
    return (
        files.where(has_pdf_header())
        .select("path", file_format().alias("format"), outcome.alias("outcome"))
        .selectExpr(
            "path", "format", "outcome.result AS pages", "outcome.error AS reason"
        )
    )


def sort_in_reading_order(documents: DataFrame) -> DataFrame:
    """Return each page's text in reading order, using an X-Y cut (Nagy and Seth, 1984).

    Large vertical gaps split the page into bands, empty gutters split each band into columns, and
    runs on nearly the same baseline form a line. Every window is limited to a single page.
    """
    pages = documents.select("path", F.posexplode("pages").alias("index", "page"))
    pages = pages.selectExpr("path", "index + 1 AS page_id", "page.*")
    page_key = ["path", "page_id"]
    runs = pages.select(
        *page_key, "source", "error", F.posexplode_outer("runs").alias("shown", "run")
    )
    runs = runs.select(*page_key, "source", "error", "shown", "run.*")

    top, left = -F.col("y"), F.col("x")
    right = left + F.length("text") * F.col("height") * _CHARACTER_WIDTH
    runs = _split_on_gaps(runs, page_key, top, top, _BAND_GAP, "band")
    runs = _split_on_gaps(runs, [*page_key, "band"], left, right, _COLUMN_GAP, "column")
    runs = _split_on_gaps(
        runs, [*page_key, "band", "column"], top, top, _LINE_GAP, "line"
    )

    lines = runs.groupBy(*page_key, "source", "error", "band", "column", "line").agg(
        _concat_in_order(["x", "shown"], " ").alias("text")
    )
    return lines.groupBy(*page_key, "source", "error").agg(
        F.count_if(F.col("text") != "").cast("int").alias("line_count"),
        _concat_in_order(["band", "column", "line"], "\n").alias("page_text"),
    )


def _extract_pages(recogniser: Recogniser | None, content: bytes) -> list[tuple]:
    pages = []
    for page_id, runs in enumerate(read_text_runs(content), 1):
        if any(run.text for run in runs):
            pages.append(("text_layer", None, runs))
        elif recogniser is None:
            pages.append(("needs_ocr", None, []))
        else:
            try:
                pages.append(("ocr", None, recogniser(content, page_id)))
            except Exception as exc:
                pages.append(("ocr_failed", str(exc), []))
    return pages


def _split_on_gaps(
    runs: DataFrame,
    region_key: list[str],
    start: Column,
    end: Column,
    gap: float,
    output_col: str,
) -> DataFrame:
    """Number a region's segments along one axis, splitting at gaps over ``gap`` text heights."""
    window = Window.partitionBy(*region_key).orderBy(start, "shown")
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = runs.withColumn(output_col, start - max_prev_end > gap * F.col("height"))
    return flagged.withColumn(output_col, F.count_if(output_col).over(window))


def _concat_in_order(order_by: list[str], separator: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"], separator
    )
