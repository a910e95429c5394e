"""Portfolio metrics and dashboard datasets, computed from the explorer listing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import is_finite, sum_or_zero
from pactmill.functions.scores import RISK_TIERS, as_percent, risk_tier, tier_counts
from pactmill.operators.explorer import FACETS, MISSING_PLACEHOLDER, summarise_listing
from pactmill.scale.joins import skew_join


def compute_headline_metrics(listing: DataFrame) -> DataFrame:
    """Compute contract and clause totals and the unweighted mean contract confidence in percent."""
    return listing.agg(
        F.count("*").alias("total_contracts"),
        F.sum("clauses").alias("total_clauses"),
        as_percent(F.avg("avg_confidence")).alias("avg_confidence"),
    )


def format_metric_captions(listing: DataFrame) -> DataFrame:
    """Format the headline and explorer metrics for display as ``panel``, ``label`` and ``text``."""

    def format_count(column: str) -> Column:
        return F.format_number(column, 0).alias(column)

    def format_percentage(column: str) -> Column:
        text = F.concat(F.format_number(column, 1), F.lit("%"))
        return F.when(is_finite(F.col(column)), text).alias(column)

    def build_panel(name: str, metrics: DataFrame) -> DataFrame:
        captions = metrics.unpivot([], metrics.columns, "label", "text").fillna(
            MISSING_PLACEHOLDER
        )
        return captions.select(F.lit(name).alias("panel"), "label", "text")

    headline = compute_headline_metrics(listing).select(
        format_count("total_contracts"),
        format_count("total_clauses"),
        format_percentage("avg_confidence"),
    )
    counts = map(format_count, ("contracts", "total_clauses", "contract_types"))
    summary = summarise_listing(listing).select(
        *counts, format_percentage("avg_confidence_pct")
    )
    return build_panel("headline", headline).union(build_panel("explorer", summary))


def count_by(listing: DataFrame, facet: str) -> DataFrame:
    """Count the ``contracts`` for each value of a facet."""
    return listing.groupBy(facet).agg(F.count("*").alias("contracts"))


def share_by(listing: DataFrame, facet: str) -> DataFrame:
    """Return the ``count_by`` result with each value's ``share`` of the portfolio."""
    total = listing.agg(F.count("*")).scalar()
    return count_by(listing, facet).withColumn("share", F.col("contracts") / total)


def break_down_risk(listing: DataFrame) -> DataFrame:
    """Aggregate contracts, risk tiers, clauses and mean confidence by type and governing law.

    A null facet marks a subtotal row of the cube.
    """
    facet_totals = listing.groupBy(*FACETS).agg(
        F.count("*").alias("contracts"),
        *tier_counts(F.col("risk_score")),
        sum_or_zero("clauses").alias("clauses"),
        F.sum("avg_confidence").alias("confidence_sum"),
        F.count("avg_confidence").alias("scored"),
    )
    count_cols = [
        "contracts",
        *(f"{tier.lower()}_risk" for tier in RISK_TIERS),
        "clauses",
    ]
    return facet_totals.cube(*FACETS).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.try_divide(F.sum("confidence_sum"), F.sum("scored")).alias("avg_confidence"),
    )


def build_clause_lineage(
    silver: DataFrame, register: DataFrame, is_current: bool = False
) -> DataFrame:
    """Join each silver row, with its document and page, to its contract's totals and risk tier.

    If the register ``is_current``, its totals identify the skewed join keys, which saves a scan.
    """
    clauses = silver.select(
        "element_id",
        "path",
        "document_name",
        "page_id",
        "element_type",
        "content_text",
        "confidence_score",
    )
    contracts = register.select(
        "path",
        "contract_type",
        "total_elements",
        "avg_confidence",
        risk_tier("avg_confidence").alias("risk_score"),
    )
    return skew_join(
        clauses, contracts, ["path"], row_count="total_elements" if is_current else None
    )


def build_line_lineage(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Join each retained line of a file, with its page, to its contract in the explorer listing."""
    clauses = lines.select(
        "path",
        "element_no",
        "document_name",
        "page_id",
        "content_text",
        "confidence_score",
    )
    contracts = listing.selectExpr(
        "path",
        *FACETS,
        "party_1",
        "party_2",
        "clauses AS total_elements",
        "avg_confidence",
        "risk_score",
    )
    return skew_join(clauses, contracts, ["path"], row_count="total_elements")


def union_metrics(
    headline: DataFrame, by_type: DataFrame, by_law: DataFrame
) -> DataFrame:
    """Union the three dashboard datasets in long format: ``dataset``, ``label`` and ``value``."""
    kpis = headline.unpivot([], headline.columns, "label", "value")
    return (
        kpis.selectExpr("'kpi' AS dataset", "label", "value")
        .union(by_type.selectExpr("'by_type'", "contract_type", "double(contracts)"))
        .union(by_law.selectExpr("'by_law'", "governing_law", "double(contracts)"))
    )


def running_totals(
    listing: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Compute totals by contract type and governing law, adding ``previous_totals`` if given."""
    partial_totals = listing.selectExpr(
        *FACETS, "1L AS contracts", "clauses", "avg_confidence AS confidence_sum"
    )
    if previous_totals is not None:
        partial_totals = partial_totals.unionByName(previous_totals)
    sums = [
        F.sum(name).alias(name) for name in ("contracts", "clauses", "confidence_sum")
    ]
    return partial_totals.groupBy(*FACETS).agg(*sums)


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Build the ``union_metrics`` output from ``running_totals`` without rescanning contracts."""
    headline = totals.agg(
        sum_or_zero("contracts").alias("total_contracts"),
        F.sum("clauses").alias("total_clauses"),
        as_percent(F.sum("confidence_sum") / F.sum("contracts")).alias(
            "avg_confidence"
        ),
    )
    counts = (
        totals.groupBy(facet).agg(F.sum("contracts").alias("contracts"))
        for facet in FACETS
    )
    return union_metrics(headline, *counts)
