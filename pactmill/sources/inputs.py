"""Readers for the input tables and for landing folders of raw files.

An input table is ``<data_dir>/<name>.parquet``: one Parquet file, or a folder of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pactmill.sources.arrivals import ARRIVAL_SCHEMA, ArrivalLog, list_files, read_files
from pactmill.sources.schemas import INPUT_SCHEMAS, check_schema

DEFAULT_BATCH_BYTES = 256 * 1024**3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default, the file source ignores files more than a week older than the newest it has seen.
_ANY_FILE_AGE = "365000d"

# Approximate number of bytes that each task reads from a landing folder.
_READ_TASK_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table after validating its files against the declared schema.

    ``read_table`` would fill a missing column with nulls; this raises ``SchemaMismatch``. Every
    job that publishes a table uses this reader, so that invalid input cannot overwrite good data.
    """
    check_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)
    return read_table(spark, data_dir, name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the existing and new files of an input table in micro-batches of ``batch_bytes``.

    Existing files are validated with ``read_checked_table``, so there must be at least one.
    """
    read_checked_table(spark, data_dir, name)
    # The streaming source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return _create_stream_reader(spark, INPUT_SCHEMAS[name], batch_bytes).parquet(
        pattern
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per file, with the ``contract_files`` schema.

    Spark skips empty files and names that start with ``_`` or ``.``; see
    ``list_skipped_files``.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files.withColumnRenamed("modificationTime", "modification_time")


def stream_landing_folder(
    spark: SparkSession,
    folder: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    log: ArrivalLog | None = None,
) -> DataFrame:
    """Like ``read_landing_folder``, but also stream new files, regardless of modification time.

    Without a ``log``, the driver lists and tracks every file, which suits a small folder. With
    one, the executors append new files to the log and the stream reads from it. Each call lists
    the folder once, and a running stream picks up files discovered by later calls.
    """
    if log is None:
        reader = _create_stream_reader(spark, _BINARY_FILE_SCHEMA, batch_bytes)
        files = reader.load(folder, "binaryFile", recursiveFileLookup=True)
        return files.withColumnRenamed("modificationTime", "modification_time")

    partition_bytes = min(batch_bytes, _READ_TASK_BYTES)
    num_partitions = log.record(folder, partition_bytes)
    partitions_per_batch = batch_bytes // partition_bytes
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).options(
        maxFileAge=_ANY_FILE_AGE,
        maxFilesPerTrigger=partitions_per_batch,
        recursiveFileLookup=True,
    )
    # Repartition, since Spark would size the tasks by the log rather than the files it references.
    num_tasks = max(
        min(num_partitions, partitions_per_batch), spark.sparkContext.defaultParallelism
    )
    return read_files(reader.parquet(log.path).repartition(num_tasks, "path"), folder)


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``reason`` for each file that the landing folder readers skip.

    The listing is distributed across the executors by subfolder.
    """
    return list_files(spark, folder).select("path", "reason").dropna()


def _create_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).options(
        maxFileAge=_ANY_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )
