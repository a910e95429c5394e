"""Extract lines, scored elements, clauses and contract fields from decoded pages.

Each file starts as a single row, so all transformations are row-local and need no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import evaluate_once
from pactmill.functions.text import readable_char_ratio

# Patterns for a contract's title, parties, governing law, page numbers and clause numbers.
TITLE_PATTERN = r"(?i)^([a-z ]+) agreement(?![\s\S])"
PARTIES_PATTERN = r"(?i)between ([^()]{1,100}) \([^()]{1,100}\) and ([^()]{1,100}) \("
GOVERNING_LAW_PATTERN = r"(?i)governed by the laws of ([^,.;]{1,60})[,.;]"
PAGE_NUMBER_PATTERN = r"^- [0-9]+ -(?![\s\S])"
CLAUSE_NUMBER_PATTERN = r"^[0-9]+\.[0-9]* "

TITLE_LINES = 3

_STRIPPED_LINE_PATTERN = r"\S(?:[^\n]*\S)?"
_HEADING_PATTERN = r"^[0-9]+\. [^.]+$"
_MAX_HEADING_BYTES = 80


def split_lines(documents: DataFrame) -> DataFrame:
    """Split each decoded file into trimmed, non-blank ``lines`` of ``page_id`` and ``text``."""

    def split_page(page: Column, index: Column) -> Column:
        texts = F.regexp_extract_all(page, F.lit(_STRIPPED_LINE_PATTERN), 0)
        return F.transform(
            texts,
            lambda text: F.struct((index + 1).alias("page_id"), text.alias("text")),
        )

    lines = evaluate_once(F.flatten(F.transform("pages", split_page))).alias("lines")
    return documents.select("path", lines).where("size(lines) > 0")


def contract_fields() -> Column:
    """Build ``extracted_fields`` for a ``split_lines`` row from each field's first match."""
    full_text = F.array_join("lines.text", " ")
    titles = F.transform(
        F.slice("lines.text", 1, TITLE_LINES),
        lambda line: F.regexp_extract(line, TITLE_PATTERN, 1),
    )

    def first_non_empty(candidates: Column) -> Column:
        return F.get(F.array_remove(candidates, ""), 0)

    def extract_or_null(pattern: str, group: int) -> Column:
        return first_non_empty(F.array(F.regexp_extract(full_text, pattern, group)))

    return F.struct(
        extract_or_null(GOVERNING_LAW_PATTERN, 1).alias("governing_law"),
        extract_or_null(PARTIES_PATTERN, 1).alias("party_1_name"),
        extract_or_null(PARTIES_PATTERN, 2).alias("party_2_name"),
        first_non_empty(titles).alias("contract_type"),
    ).alias("extracted_fields")


def extract_fields(documents: DataFrame) -> DataFrame:
    """Extract the governing law, both parties and contract type from each file with text."""
    fields_df = split_lines(documents).select("path", contract_fields())
    return fields_df.select("path", "extracted_fields.*")


def split_elements(documents: DataFrame) -> DataFrame:
    """Return one scored element per line, numbered from 0, with its file's extracted fields."""
    lines = (
        split_lines(documents)
        .select("path", "lines", contract_fields())
        .select(
            "path",
            "extracted_fields",
            F.posexplode("lines").alias("element_no", "line"),
        )
    )
    return lines.select(
        "path",
        "element_no",
        "line.page_id",
        _layout_label(F.col("line.text"), F.col("element_no")).alias("element_type"),
        F.col("line.text").alias("content_text"),
        evaluate_once(readable_char_ratio("line.text")).alias("confidence_score"),
        "extracted_fields",
    )


def as_contract_elements(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert ``split_elements`` rows to the ``contract_elements`` schema shared by all jobs.

    A file's IDs increment from a 62-bit hash of its path, so they are stable across runs. They
    are negative to avoid collisions with IDs from an external extractor.
    """
    first_id = F.shiftrightunsigned(F.xxhash64("path"), 2) + F.lit(-(2**63))
    return lines.select(
        (first_id + F.col("element_no")).alias("element_id"),
        "path",
        "page_id",
        "element_type",
        "content_text",
        "confidence_score",
        "extracted_fields",
        F.current_timestamp().alias("extracted_at"),
        *extra_columns,
    )


def body_lines(documents: DataFrame) -> DataFrame:
    """Return the output of ``split_lines`` with page-number lines removed."""
    body = F.filter("lines", lambda line: ~_is_page_number(line["text"]))
    return (
        split_lines(documents)
        .select("path", evaluate_once(body).alias("lines"))
        .where("size(lines) > 0")
    )


def split_into_clauses(lines: Column, starts: Column) -> Column:
    """Split lines into clauses at the ascending indexes ``starts``, which must begin with 0."""

    def build_clause(start: Column, clause_index: Column) -> Column:
        end = F.coalesce(F.get(starts, clause_index + 1), F.size(lines)) - 1
        texts = F.transform(F.sequence(start, end), lambda index: lines[index]["text"])
        return F.struct(
            (clause_index + 1).alias("clause_no"),
            lines[start]["page_id"].alias("first_page"),
            lines[end]["page_id"].alias("last_page"),
            (end - start + 1).alias("line_count"),
            F.array_join(texts, " ").alias("clause_text"),
        )

    return F.transform(starts, build_clause)


def clause_starts() -> Column:
    """Return the clause start indexes in ``lines``: the first line and every numbered line."""

    def index_if_start(text: Column, index: Column) -> Column:
        return F.when((index == 0) | text.rlike(CLAUSE_NUMBER_PATTERN), index)

    return F.array_compact(F.transform("lines.text", index_if_start))


def rejoin_clauses(documents: DataFrame) -> DataFrame:
    """Merge hard-wrapped lines into clauses, from one numbered line to the next, across pages."""
    with_starts = body_lines(documents).withColumn("starts", clause_starts())
    return with_starts.select(
        "path", F.inline(split_into_clauses(F.col("lines"), F.col("starts")))
    )


def _is_page_number(text: Column) -> Column:
    return text.startswith("- ") & text.rlike(PAGE_NUMBER_PATTERN)


def _layout_label(text: Column, element_no: Column) -> Column:
    return (
        F.when(text.contains("| "), "table")
        .when(F.octet_length(text) > _MAX_HEADING_BYTES, "text")
        .when((element_no < TITLE_LINES) & text.rlike(r"(?i)\bagreement$"), "title")
        .when(text.rlike(_HEADING_PATTERN), "section_header")
        .when(_is_page_number(text), "page_footer")
        .otherwise("text")
    )
