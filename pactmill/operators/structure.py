"""Document section outlines and page gap detection.

One filing can hold a large share of all elements, so to avoid skew no window spans a whole
document's rows. Windows run within bounded buckets, and a second window over one summary row per
bucket combines the results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactmill.functions.scores import is_confident
from pactmill.scale.ordering import drop_copies, with_range_bucket

HEADING_TYPE = "section_header"

# Page numbers are 32-bit, so a document has at most 2**21 buckets of this size.
_PAGES_PER_BUCKET = 2**10


def outline_sections(elements: DataFrame) -> DataFrame:
    """Build a table of contents with each section's heading, element count and page range.

    A section runs from one heading to the next. Elements before the first heading form section 0.
    """
    is_heading = F.col("element_type").eqNullSafe(HEADING_TYPE)
    bucketed = with_range_bucket(elements, "element_id", "stretch")
    flagged = bucketed.select(
        "path",
        "stretch",
        "element_id",
        "page_id",
        is_heading.alias("opens"),
        F.when(is_heading, F.col("content_text")).alias("heading"),
    )

    running_window = Window.partitionBy("path", "stretch").orderBy("element_id")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_sections = (
        drop_copies(flagged, "element_id")
        .withColumn("headings_so_far", F.count_if("opens").over(running_window))
        .groupBy("path", "stretch", "headings_so_far")
        .agg(
            F.max("heading").alias("heading"),
            F.min("element_id").alias("first_element_id"),
            F.count("*").alias("element_count"),
            F.min("page_id").alias("first_page"),
            F.max("page_id").alias("last_page"),
        )
    )

    document_window = Window.partitionBy("path").orderBy("stretch")
    offsets = (
        bucketed.groupBy("path", "stretch")
        .agg(
            F.count_distinct(F.when(is_heading, F.col("element_id"))).alias("headings")
        )
        .withColumn(
            "headings_before",
            F.sum("headings").over(document_window) - F.col("headings"),
        )
    )
    section_no = F.expr("int(headings_before + headings_so_far)").alias("section_no")
    return (
        partial_sections.join(offsets, ["path", "stretch"])
        .groupBy("path", section_no)
        .agg(
            F.max("heading").alias("heading"),
            F.min("first_element_id").alias("first_element_id"),
            F.sum("element_count").alias("element_count"),
            F.min("first_page").alias("first_page"),
            F.max("last_page").alias("last_page"),
        )
    )


def find_page_gaps(elements: DataFrame) -> DataFrame:
    """Find page ranges, from page 1 to a document's last, where no element qualifies for silver."""
    pages = (
        elements.where("page_id >= 1")
        .groupBy("path", F.col("page_id").cast("long").alias("page"))
        .agg(F.bool_or(is_confident()).alias("covered"))
        .withColumn("stretch", F.expr(f"page div {_PAGES_PER_BUCKET}"))
    )
    # Each candidate gap lies strictly between the pages ``after`` and ``before``.
    bucket_window = Window.partitionBy("path", "stretch").orderBy("page")
    intra_bucket_gaps = pages.where("covered").select(
        "path",
        F.lag("page").over(bucket_window).alias("after"),
        F.col("page").alias("before"),
    )

    bucket_summaries = pages.groupBy("path", "stretch").agg(
        F.expr("min(page) FILTER (WHERE covered) AS first_covered"),
        F.expr("max(page) FILTER (WHERE covered) AS last_covered"),
        F.max("page").alias("last_page"),
    )
    document_window = Window.partitionBy("path").orderBy("stretch")
    previous_covered_page = F.max("last_covered").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_gaps = bucket_summaries.withColumns(
        {
            "covered_earlier": F.coalesce(previous_covered_page, F.lit(0)),
            "is_last": F.isnull(F.lead("stretch").over(document_window)),
        }
    ).selectExpr(
        "path",
        """stack(2, covered_earlier, first_covered,
                    coalesce(last_covered, covered_earlier), if(is_last, last_page + 1, NULL))
           AS (after, before)""",
    )
    return (
        intra_bucket_gaps.unionByName(boundary_gaps)
        .where("before - after > 1")
        .selectExpr(
            "path",
            "int(after + 1) AS first_page",
            "int(before - 1) AS last_page",
            "int(before - after - 1) AS missing_pages",
        )
    )
