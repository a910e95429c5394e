"""Jobs that build the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators import reports
from pactmill.operators.cleaning import POSITION_COLUMNS, clean_elements
from pactmill.operators.explorer import count_filter_matches, list_contracts
from pactmill.plans.layers import refresh_contract_summary
from pactmill.sources import tables
from pactmill.sources.warehouse import Warehouse


def refresh_dashboard(elements: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the counter, distribution and lineage tables, and return the metrics.

    All four tables derive from one stored summary of ``elements``, whose file listing is fixed
    at read time, so they stay consistent even while new files arrive.
    """
    silver = clean_elements(elements, POSITION_COLUMNS)
    contracts = refresh_contract_summary(silver, warehouse)
    listing = list_contracts(contracts)
    *metrics, _ = warehouse.replace_all(
        {
            tables.DASHBOARD_COUNTERS: reports.compute_headline_metrics(listing),
            tables.DASHBOARD_BY_TYPE: reports.count_by(listing, "contract_type"),
            tables.DASHBOARD_BY_LAW: reports.count_by(listing, "governing_law"),
            tables.DASHBOARD_LINEAGE: reports.build_clause_lineage(
                silver, contracts, is_current=True
            ),
        }
    )
    return reports.union_metrics(*metrics)


def read_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of the per-contract table at ``<warehouse>/<table name>``."""
    warehouse_path, _, table_name = location.rstrip("/").rpartition("/")
    tables_by_name = {table.name: table for table in tables.CONTRACT_TABLES}
    if table_name not in tables_by_name:
        raise ValueError(
            f"{location} does not end in one of {', '.join(tables_by_name)}"
        )
    return Warehouse(spark, warehouse_path or ".").read(tables_by_name[table_name])


def build_report_metrics(contracts: DataFrame, filters: DataFrame) -> DataFrame:
    """Union the counters, both distributions and the match count of each saved filter."""
    listing = list_contracts(contracts)
    metrics = reports.union_metrics(
        reports.compute_headline_metrics(listing),
        reports.count_by(listing, "contract_type"),
        reports.count_by(listing, "governing_law"),
    )
    match_counts = count_filter_matches(listing, filters)
    return metrics.union(
        match_counts.selectExpr("'selection'", "string(filter_id)", "double(shown)")
    )
