"""Contract explorer: the user-facing view of the register, with facets and saved filters."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import all_of, sum_or_zero
from pactmill.functions.scores import as_percent, risk_tier
from pactmill.functions.text import base_name
from pactmill.scale.joins import null_safe_join, skew_join
from pactmill.scale.ordering import with_position

# Display placeholders for a missing type and other missing values, and the filter wildcard.
UNKNOWN_TYPE = "Unknown"
MISSING_PLACEHOLDER = "-"
ANY_VALUE = "All"

FACETS = ("contract_type", "governing_law")
FILTER_COLUMNS = (*FACETS, "risk_score")
DISPLAY_COLUMNS = (
    "document_name",
    *FACETS,
    "party_1",
    "party_2",
    "clauses",
    "confidence_pct",
)


def list_contracts(register: DataFrame) -> DataFrame:
    """Build the listing used by all reports. Defaults replace only nulls, not empty strings."""

    def get_field_or_default(field: str) -> Column:
        return F.coalesce(f"extracted_fields.{field}", F.lit(MISSING_PLACEHOLDER))

    return register.select(
        "path",
        F.coalesce("filename", base_name("path")).alias("document_name"),
        F.coalesce("contract_type", F.lit(UNKNOWN_TYPE)).alias("contract_type"),
        get_field_or_default("governing_law").alias("governing_law"),
        get_field_or_default("party_1_name").alias("party_1"),
        get_field_or_default("party_2_name").alias("party_2"),
        F.col("total_elements").alias("clauses"),
        as_percent(F.col("avg_confidence")).alias("confidence_pct"),
        risk_tier("avg_confidence").alias("risk_score"),
        "avg_confidence",
    )


def order_by_confidence(listing: DataFrame) -> DataFrame:
    """Rank all contracts by descending unrounded confidence, breaking ties by path."""
    projected = listing.select("path", "avg_confidence", *DISPLAY_COLUMNS)
    ranked = with_position(projected, [F.desc_nulls_last("avg_confidence"), "path"])
    return ranked.select("path", "position", *DISPLAY_COLUMNS)


def summarise_listing(listing: DataFrame) -> DataFrame:
    """Compute the listing's summary metrics. Mean confidence uses the displayed percentages."""
    return listing.agg(
        F.count("*").alias("contracts"),
        F.avg(F.nanvl("confidence_pct", F.lit(None))).alias("avg_confidence_pct"),
        sum_or_zero("clauses").alias("total_clauses"),
        F.count_distinct("contract_type").alias("contract_types"),
    )


def list_facet_values(listing: DataFrame) -> DataFrame:
    """Return the distinct values of each facet, numbered in code point order."""
    values = listing.unpivot([], list(FACETS), "facet", "value").distinct()
    ranked = with_position(values, ["value"], restart_by=["facet"])
    return ranked.selectExpr("facet", "value", "int(position) AS position")


def select_contracts(
    listing: DataFrame,
    contract_type: str | None = None,
    governing_law: str | None = None,
    risk_score: str | None = None,
) -> DataFrame:
    """Filter contracts by the given values. None or ``All`` matches any value."""
    criteria = zip(FILTER_COLUMNS, (contract_type, governing_law, risk_score))
    return listing.where(
        all_of(
            F.col(name) == value
            for name, value in criteria
            if value not in (None, ANY_VALUE)
        )
    )


def chosen(column: str) -> Column:
    """Return a filter column's selected value, or null if it is a wildcard."""
    return F.nullif(column, F.lit(ANY_VALUE)).alias(column)


def apply_filters(listing: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each saved filter to the contracts it matches.

    Each contract is exploded into eight join keys, with every subset of type, law and risk tier
    set to null. This turns wildcard matching into an equi-join.
    """
    combinations = product(*((name, "NULL") for name in FILTER_COLUMNS))
    join_keys_sql = ", ".join(
        f"array({', '.join(combination)})" for combination in combinations
    )
    keyed_contracts = listing.withColumn(
        "choice", F.expr(f"explode(array({join_keys_sql}))")
    )
    keyed_filters = filters.select(
        "filter_id", F.array(*map(chosen, FILTER_COLUMNS)).alias("choice")
    )
    matches = skew_join(keyed_contracts, keyed_filters, ["choice"])
    return matches.select("filter_id", "path", *DISPLAY_COLUMNS, "risk_score")


def count_filter_matches(listing: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the number of contracts matching each saved filter, and the total contract count."""
    combinations = listing.groupBy(*FILTER_COLUMNS).count()
    # The listing has no nulls in these columns, so the cube's nulls can represent wildcards.
    counts = combinations.cube(*FILTER_COLUMNS).agg(F.sum("count").alias("shown"))
    criteria = filters.select("filter_id", *map(chosen, FILTER_COLUMNS))
    return null_safe_join(criteria, counts, FILTER_COLUMNS, "left").select(
        "filter_id",
        F.coalesce("shown", F.lit(0)).alias("shown"),
        listing.agg(F.count("*")).scalar().alias("total"),
    )
