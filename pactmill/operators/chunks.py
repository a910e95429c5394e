"""Build searchable chunks from cleaned clauses, preserving document and page lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import evaluate_once
from pactmill.functions.scores import is_confident
from pactmill.functions.text import (
    base_name,
    has_content,
    readable_char_ratio,
    collapse_whitespace,
)
from pactmill.operators.extraction import body_lines, clause_starts, split_elements
from pactmill.scale.ordering import drop_copies

LINEAGE_COLUMNS = (
    "path",
    "document_name",
    "page_id",
    "element_type",
    "confidence_score",
)
CHUNK_COLUMNS = ("chunk_id", *LINEAGE_COLUMNS, "chunk_text")

# Unique keys for chunks built directly from a file.
LINE_KEY = ("path", "element_no")
PASSAGE_KEY = ("path", "passage_no")

PASSAGE_WORDS = 200
PASSAGE_STRIDE = 160
PASSAGE_LINES = 20


def as_chunks(elements: DataFrame) -> DataFrame:
    """Convert high-confidence elements with text to chunks, without deduplicating."""
    valid_elements = elements.where(
        is_confident() & has_content("content_text")
    ).selectExpr(
        "element_id AS chunk_id",
        "path",
        "page_id",
        "element_type",
        "confidence_score",
        "content_text AS chunk_text",
    )
    return valid_elements.withColumn("document_name", base_name("path")).select(
        *CHUNK_COLUMNS
    )


def build_chunks(elements: DataFrame) -> DataFrame:
    """Build one chunk per distinct high-confidence element with text."""
    return drop_copies(as_chunks(elements), "chunk_id")


def build_line_chunks(documents: DataFrame) -> DataFrame:
    """Build one chunk per high-confidence line of the decoded files."""
    lines = split_elements(documents).where(is_confident())
    return lines.withColumn("document_name", base_name("path")).selectExpr(
        "path", "document_name", "element_no", "page_id", "content_text AS chunk_text"
    )


def clause_chunks(documents: DataFrame) -> DataFrame:
    """Build one chunk per high-confidence clause of the decoded files, splitting long clauses.

    A passage ends after ``PASSAGE_LINES`` lines, or at a page break that ends a sentence.
    ``page_id`` is its first page, and ``page_starts`` holds the text ``offset`` of each later page.
    """
    lines = F.col("lines")

    def mark_page_split(line: Column, index: Column) -> Column:
        prev_line = F.get(lines, index - 1)
        return F.when(
            (line["page_id"] != prev_line["page_id"]) & prev_line["text"].endswith("."),
            index,
        )

    def split_clause(start: Column, clause_index: Column) -> Column:
        end = F.coalesce(F.get("starts", clause_index + 1), F.size(lines))
        return F.transform(
            F.sequence(start, end - 1, F.lit(PASSAGE_LINES)),
            lambda passage_start: F.transform(
                F.sequence(
                    passage_start, F.least(passage_start + PASSAGE_LINES, end) - 1
                ),
                lambda i: lines[i],
            ),
        )

    starts = F.array_union(
        clause_starts(), F.array_compact(F.transform(lines, mark_page_split))
    )
    with_starts = body_lines(documents).withColumn("starts", F.sort_array(starts))
    passages = F.posexplode(F.flatten(F.transform("starts", split_clause))).alias(
        "passage_no", "lines"
    )
    texts = with_starts.select("path", passages).withColumn(
        "chunk_text", F.array_join("lines.text", " ")
    )
    chunks = texts.select(
        *PASSAGE_KEY,
        base_name("path").alias("document_name"),
        lines[0]["page_id"].alias("page_id"),
        F.lit("text").alias("element_type"),
        evaluate_once(readable_char_ratio("chunk_text")).alias("confidence_score"),
        "chunk_text",
        _page_starts(lines).alias("page_starts"),
    )
    return chunks.where(is_confident())


def split_passages(
    chunks: DataFrame, size: int = PASSAGE_WORDS, stride: int = PASSAGE_STRIDE
) -> DataFrame:
    """Split chunks into sliding-window passages of up to ``size`` words, ``stride`` words apart.

    The overlap keeps a sentence that spans a boundary intact in one passage. Splitting stops at
    the first passage that includes the last word.
    """
    if not 0 < stride <= size:
        raise ValueError("the stride must be positive and no longer than a passage")
    last_passage_no_sql = f"int(ceil(greatest(size(words) - {size}, 0) / {stride}))"
    passage_sql = f"array_join(slice(words, passage_no * {stride} + 1, {size}), ' ')"
    return (
        chunks.withColumn("tidy", F.trim(collapse_whitespace(F.col("chunk_text"))))
        .withColumn("words", F.split("tidy", " "))
        .withColumn(
            "passage_no", F.expr(f"explode(sequence(0, {last_passage_no_sql}))")
        )
        .selectExpr(
            "chunk_id AS element_id",
            "passage_no",
            *LINEAGE_COLUMNS[1:],
            f"if(size(words) <= {size}, tidy, {passage_sql}) AS chunk_text",
            f"least(size(words) - passage_no * {stride}, {size}) AS word_count",
        )
    )


def _page_starts(lines: Column) -> Column:
    def mark_page_start(line: Column, index: Column) -> Column:
        offset = F.length(F.array_join(F.slice(lines["text"], 1, index), " ")) + 1
        start = F.struct(offset.alias("offset"), line["page_id"].alias("page_id"))
        return F.when(line["page_id"] != F.get(lines, index - 1)["page_id"], start)

    return F.array_compact(F.transform(lines, mark_page_start))
