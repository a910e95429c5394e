"""Ingest a folder of raw files into gold and the search index, and report each file's status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactmill.operators.embedding import HASHED_WORDS, Embedder
from pactmill.operators.files import Decoder
from pactmill.session import small_files_session
from pactmill.sources import tables
from pactmill.sources.arrivals import ArrivalLog
from pactmill.sources.decoders import read_any_format
from pactmill.sources.folders import Folder
from pactmill.sources.inputs import list_skipped_files, stream_landing_folder
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.dashboard import start_folder_pipeline


def process_folder(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    decoder: Decoder | None = read_any_format,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Ingest a folder's new files into gold and the index, and return each file's status."""
    spark = small_files_session(spark)
    warehouse = Warehouse(spark, target)
    files = stream_landing_folder(
        spark, folder, log=ArrivalLog(warehouse, tables.FOLDER.files)
    )
    start_folder_pipeline(files, warehouse, None, decoder, embedder).awaitTermination()
    warehouse.replace(tables.FOLDER_SKIPPED, list_skipped_files(spark, folder))

    prefix_length = len(Folder(spark, folder).qualified().rstrip("/")) + 1
    status_report = report_file_status(warehouse)
    relative_path = F.substr("path", F.lit(prefix_length + 1)).alias("relative_path")
    return status_report.select(relative_path, *status_report.drop("path").columns)


def report_file_status(warehouse: Warehouse) -> DataFrame:
    """Return each landed file's ``status`` with its gold columns and index counts."""
    skipped = warehouse.read(tables.FOLDER_SKIPPED).selectExpr(
        "path", "'no_clauses' AS status"
    )
    rejected = warehouse.read(tables.get_quarantine_table(tables.FOLDER.lines)).select(
        "path", "status"
    )
    index_counts = (
        warehouse.read(tables.FOLDER_CHUNKS)
        .groupBy("path")
        .agg(
            F.count("*").alias("indexed_chunks"),
            F.count_distinct("page_id").alias("indexed_pages"),
        )
    )
    indexed = warehouse.read(tables.FOLDER.contracts).selectExpr(
        "path",
        "'indexed' AS status",
        "extracted_fields.*",
        "total_elements",
        "avg_confidence",
        "risk_score",
    )
    return (
        indexed.join(index_counts, "path", "left")
        .unionByName(rejected.union(skipped).distinct(), allowMissingColumns=True)
        .fillna(0, ["total_elements", "indexed_chunks", "indexed_pages"])
    )
