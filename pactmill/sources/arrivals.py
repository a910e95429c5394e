"""List and read a landing folder on the executors, so the driver never holds the file listing.

The file system must be supported by Arrow: a mounted folder, HDFS, S3, GCS or Azure.
"""

from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactmill.sources import tables
from pactmill.sources.catalog import TableSpec
from pactmill.sources.folders import Folder
from pactmill.sources.scratch import staged
from pactmill.sources.warehouse import Warehouse

ARRIVAL_SCHEMA = "path string, length bigint"

# File and folder names that Spark's file sources ignore.
_HIDDEN_PATH_PATTERN = r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)"

# A task flushes its buffered files as a batch once they reach this size.
_MAX_BUFFERED_BYTES = 8 << 20


class ArrivalLog:
    """A log of the files discovered for a bronze table, with one batch per set of new files."""

    def __init__(self, warehouse: Warehouse, bronze: TableSpec):
        self._warehouse = warehouse
        self._bronze = bronze
        self._table = tables.get_arrivals_table(bronze)
        self.path = warehouse.path_of(self._table)

    def record(self, folder: str, partition_bytes: int) -> int:
        """Append the folder's new files to the log and return the number of partitions.

        Each partition references about ``partition_bytes`` of input files.
        """
        warehouse = self._warehouse
        new_files = (
            list_files(warehouse.spark, folder).where("reason IS NULL").drop("reason")
        )
        # The bronze table may contain files ingested by a stream that had no arrival log.
        for table in filter(warehouse.exists, (self._table, self._bronze)):
            new_files = new_files.join(
                warehouse.read(table).hint("merge"), "path", "left_anti"
            )
        with staged(new_files) as staged_files:
            num_files, total_bytes = staged_files.agg(
                F.count("*"), F.sum("length")
            ).first()
            num_partitions = (
                min(num_files, total_bytes // partition_bytes + 1) if num_files else 1
            )
            batch_count = warehouse.batch_count(self._table)
            if num_files or not batch_count:
                warehouse.append(
                    self._table, staged_files.repartition(num_partitions), batch_count
                )
        return num_partitions


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with their ``path``, ``length`` and any ``reason`` to skip them.

    The listing is distributed across the executors by subfolder.
    """
    folder_uri, filesystem, root = _open_folder(spark, folder)

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_null()
                for name in batch["name"].filter(batch["length"].is_null()).to_pylist():
                    infos = filesystem.get_file_info(
                        fs.FileSelector(root + name, recursive=recursive)
                    )
                    rows = [
                        {"name": info.path[len(root) :], "length": info.size}
                        for info in infos
                    ]
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return entries.mapInArrow(list_folders, "name string, length bigint")

    # Entries with a null length are folders.
    top_level = expand_folders(
        spark.sql("SELECT '' AS name, bigint(NULL) AS length"), recursive=False
    )
    files = expand_folders(
        top_level.repartition(spark.sparkContext.defaultParallelism, "name"), True
    ).dropna()
    skip_reason = (
        F.when(F.col("name").rlike(_HIDDEN_PATH_PATTERN), "the name marks it as hidden")
        .when(F.col("length") == 0, "the file has no bytes")
        .alias("reason")
    )
    return files.select(
        F.concat(F.lit(folder_uri), "name").alias("path"), "length", skip_reason
    )


def read_files(arrivals: DataFrame, folder: str) -> DataFrame:
    """Read each ``path`` under ``folder`` into one row with the ``contract_files`` schema.

    Files removed from the folder since they were listed are skipped.
    """
    folder_uri, filesystem, root = _open_folder(arrivals.sparkSession, folder)
    schema = pa.schema(
        {"path": pa.string(), "modified_ms": pa.int64(), "content": pa.binary()}
    )

    def read_file(path: str) -> dict | None:
        if not path.startswith(f"{folder_uri}/"):
            raise ValueError(
                f"{path} is still to be read, but does not lie in {folder_uri}"
            )
        info = filesystem.get_file_info(root + path[len(folder_uri) :])
        if (
            not info.is_file
            and filesystem.get_file_info(root).type == fs.FileType.Directory
        ):
            return None
        with filesystem.open_input_file(info.path) as file:
            return {
                "path": path,
                "modified_ms": info.mtime_ns // 10**6,
                "content": file.read(),
            }

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for row in filter(None, map(read_file, batch["path"].to_pylist())):
                rows.append(row)
                buffered_bytes += len(row["content"])
                if buffered_bytes >= _MAX_BUFFERED_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = arrivals.mapInArrow(
        read_partition, "path string, modified_ms bigint, content binary"
    )
    return files.selectExpr(
        "path",
        "timestamp_millis(modified_ms) AS modification_time",
        "bigint(length(content)) AS length",
        "content",
    )


def _open_folder(spark: SparkSession, folder: str) -> tuple[str, fs.FileSystem, str]:
    """Return the folder's URI as Spark reports it, its Arrow file system and its path there."""
    folder_uri = Folder(spark, folder).qualified().rstrip("/")
    return folder_uri, *fs.FileSystem.from_uri(quote(folder_uri, safe="/:@"))
