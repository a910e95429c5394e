"""Jobs that maintain the bronze, silver and gold tables, the register and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators.cleaning import clean_elements
from pactmill.operators.embedding import HASHED_WORDS, Embedder
from pactmill.operators.expectations import STRICT_RULES, Rules
from pactmill.operators.files import Decoder, fingerprint_files
from pactmill.operators.insights import flatten_register
from pactmill.plans import dashboard, layers, uploads
from pactmill.sources import tables
from pactmill.sources.decoders import read_any_format
from pactmill.sources.inputs import read_checked_table, stream_table
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.bronze import start_bronze_ingest


def bronze_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream landed files into bronze exactly once across restarts, and list them with digests."""
    warehouse = Warehouse(spark, target)
    files = stream_table(spark, data_dir, "contract_files")
    start_bronze_ingest(files, warehouse).awaitTermination()
    return fingerprint_files(warehouse.read(tables.BRONZE_FILES))


def silver_clean_elements(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flatten elements with confidence above 0.5 into silver and count rule violations."""
    elements = read_checked_table(spark, data_dir, "contract_elements")
    return layers.refresh_silver(elements, Warehouse(spark, target))


def silver_strict_quarantine(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: Rules = STRICT_RULES,
) -> DataFrame:
    """Keep elements that pass all rules (default: 0.8 confidence cut-off); quarantine the rest."""
    elements = read_checked_table(spark, data_dir, "contract_elements")
    return layers.refresh_strict_silver(elements, Warehouse(spark, target), rules)


def gold_insights(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    list_types: bool = True,
) -> DataFrame:
    """Refresh the gold table of per-contract aggregates.

    Includes clause count, mean confidence, element types, longest clause and risk tier.
    """
    silver = clean_elements(read_checked_table(spark, data_dir, "contract_elements"))
    return layers.refresh_gold(silver, Warehouse(spark, target), list_types)


def layers_full_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    list_types: bool = True,
) -> DataFrame:
    """Refresh bronze, silver and gold in order, and return a summary of each layer."""
    return layers.refresh_layers(
        stream_table(spark, data_dir, "contract_files"),
        read_checked_table(spark, data_dir, "contract_elements"),
        Warehouse(spark, target),
        list_types,
    )


def contract_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build exactly one row per document, using the most common field values among its clauses."""
    silver = clean_elements(read_checked_table(spark, data_dir, "contract_elements"))
    return flatten_register(
        layers.refresh_contract_summary(silver, Warehouse(spark, target))
    )


def register_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert newly extracted contracts into the register, retaining archived contracts."""
    silver = clean_elements(read_checked_table(spark, data_dir, "contract_elements"))
    register = read_checked_table(spark, data_dir, "contract_register")
    merged = layers.merge_into_register(silver, register, Warehouse(spark, target))
    flattened = flatten_register(merged)
    return flattened.select("path", "action", *flattened.drop("path", "action").columns)


def stored_gold_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the register and report its metrics before and after merging new extractions."""
    register = read_checked_table(spark, data_dir, "contract_register")
    silver = clean_elements(read_checked_table(spark, data_dir, "contract_elements"))
    filters = read_checked_table(spark, data_dir, "explorer_filters")
    warehouse = Warehouse(spark, target)

    def build_report(stage: str) -> DataFrame:
        metrics = dashboard.build_report_metrics(
            warehouse.read(tables.CONTRACT_REGISTER), filters
        )
        return metrics.selectExpr(f"'{stage}' AS stage", "*")

    warehouse.replace(tables.CONTRACT_REGISTER, register)
    before = build_report("before")
    layers.merge_into_register(silver, register, warehouse)
    return before.union(build_report("after"))


def apply_contract_uploads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder | None = read_any_format,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Upsert contracts from new and amended files into silver, the register and the index."""
    initial = uploads.Portfolio(
        clean_elements(read_checked_table(spark, data_dir, "contract_elements")),
        read_checked_table(spark, data_dir, "contract_register"),
        read_checked_table(spark, data_dir, "clause_index"),
    )
    files = read_checked_table(spark, data_dir, "contract_files")
    return uploads.apply_uploads(
        files, initial, Warehouse(spark, target), decoder, embedder
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dashboard's tables, and return its KPIs and both distributions."""
    elements = read_checked_table(spark, data_dir, "contract_elements")
    return dashboard.refresh_dashboard(elements, Warehouse(spark, target))
