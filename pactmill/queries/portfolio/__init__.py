"""Reports on the contract register: metrics, explorer views, lineage and parties.

They read the input table ``contract_register``, unless ``contracts`` points to a per-contract table
written by another job, such as ``<target>/contract_summary`` or ``<target>/folder_contracts``.
"""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators import explorer, parties, reports
from pactmill.operators.cleaning import POSITION_COLUMNS, clean_elements
from pactmill.operators.extraction_quality import estimate_cardinality_by_law
from pactmill.plans.dashboard import read_contracts
from pactmill.sources.inputs import read_table


def portfolio_kpis(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Compute the headline KPIs: contract count, clause count and mean extraction confidence."""
    return reports.compute_headline_metrics(_read_listing(spark, data_dir, contracts))


def portfolio_captions(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Format the headline and explorer metrics as display strings, such as 12,345 and 87.5%."""
    return reports.format_metric_captions(_read_listing(spark, data_dir, contracts))


def contracts_by_type(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Count contracts by type."""
    return reports.count_by(_read_listing(spark, data_dir, contracts), "contract_type")


def contracts_by_law(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Compute the count and share of contracts by governing law."""
    return reports.share_by(_read_listing(spark, data_dir, contracts), "governing_law")


def risk_breakdown(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Aggregate contract counts, risk tiers and confidence by type and law.

    Includes subtotals and a grand total.
    """
    return reports.break_down_risk(_read_listing(spark, data_dir, contracts))


def contract_explorer(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """List all contracts for display, numbered by descending extraction confidence."""
    return explorer.order_by_confidence(_read_listing(spark, data_dir, contracts))


def explorer_summary(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Compute the explorer's four summary metrics with no filters applied."""
    return explorer.summarise_listing(_read_listing(spark, data_dir, contracts))


def facet_values(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Return the sorted facet values for the explorer's type and law filters."""
    return explorer.list_facet_values(_read_listing(spark, data_dir, contracts))


def filter_contracts(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Return the contracts that match each saved filter on type, law and risk tier."""
    filters = read_table(spark, data_dir, "explorer_filters")
    return explorer.apply_filters(_read_listing(spark, data_dir, contracts), filters)


def filter_match_counts(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Return the matching and total contract counts for each saved filter."""
    filters = read_table(spark, data_dir, "explorer_filters")
    return explorer.count_filter_matches(
        _read_listing(spark, data_dir, contracts), filters
    )


def document_lineage(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Return each cleaned clause with its document, page, contract totals and risk tier."""
    silver = clean_elements(
        read_table(spark, data_dir, "contract_elements"), POSITION_COLUMNS
    )
    return reports.build_clause_lineage(
        silver, _read_register(spark, data_dir, contracts)
    )


def jurisdiction_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of contracts, parties and clause texts by governing law."""
    return estimate_cardinality_by_law(
        clean_elements(read_table(spark, data_dir, "contract_elements"))
    )


def party_portfolio(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Compute totals per party, regardless of which side of the contract it is on."""
    return parties.summarise_parties(_read_register(spark, data_dir, contracts))


def party_networks(
    spark: SparkSession, data_dir: str, contracts: str | None = None
) -> DataFrame:
    """Find connected components in the graph of parties linked by contracts."""
    return parties.find_networks(_read_register(spark, data_dir, contracts))


def _read_listing(
    spark: SparkSession, data_dir: str, contracts: str | None
) -> DataFrame:
    return explorer.list_contracts(_read_register(spark, data_dir, contracts))


def _read_register(
    spark: SparkSession, data_dir: str, contracts: str | None
) -> DataFrame:
    if contracts is None:
        return read_table(spark, data_dir, "contract_register")
    return read_contracts(spark, contracts)
