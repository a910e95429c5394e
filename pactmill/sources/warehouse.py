"""Named Parquet tables with atomic, idempotent writes.

Overwriting a Parquet directory deletes the old data before the new data is complete, and appending
duplicates a replayed batch. Each write therefore goes to a hidden staging directory and is
committed by renaming it to the table's next snapshot or to the batch's partition. Concurrent
writes to the same table are not supported.
"""

import hashlib
import os
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pactmill.parallelism import run_concurrently
from pactmill.sources.catalog import BATCH_COLUMN, Database, TableSpec
from pactmill.sources.folders import Folder
from pactmill.sources.scratch import new_scratch_path


class Warehouse:
    """Tables stored under one location and registered in one database of the session catalog.

    ``location`` defaults to a new directory under ``spark.checkpoint.dir``. ``database`` defaults
    to a name derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.location = _to_absolute_path(location or new_scratch_path(spark))
        database = (
            database
            or f"pactmill_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.database = Database(spark, database, self.location)
        self._folders: dict[str, Folder] = {}
        self._schemas: dict[str, StructType] = {}

    def replace(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the new snapshot. ``df`` may read from the same table."""
        if table.streamed:
            raise ValueError(f"{table.name} is streamed, so it can only be appended to")
        folder = self._folder(table)
        previous_snapshot = self.snapshot_number(table)
        path = self._write(table, df, _snapshot_name(previous_snapshot + 1))
        self.database.publish(table, df.schema, path)
        # Expire this run's old snapshots, except the previous one, which may still have readers.
        folder.discard_own(
            keep=[f"{folder.path}/{_snapshot_name(previous_snapshot)}", path]
        )
        return self._scan(table, path)

    def replace_all(
        self, dfs_by_table: Mapping[TableSpec, DataFrame]
    ) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return their snapshots in input order."""
        return run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in dfs_by_table.items())
        )

    def append(self, table: TableSpec, df: DataFrame, batch_id: int) -> DataFrame:
        """Append ``df`` unless ``batch_id`` is already committed, and return the stored batch."""
        if not table.streamed:
            raise ValueError(
                f"{table.name} is not streamed, so it can only be replaced"
            )
        if not self.has_batch(table, batch_id):
            self._write(table, df, _batch_partition_name(batch_id))
        self.database.publish_batch(
            table, df.schema, self._folder(table).path, batch_id
        )
        return self.read_batch(table, batch_id)

    def append_all(
        self, dfs_by_table: Mapping[TableSpec, DataFrame], batch_id: int
    ) -> list[DataFrame]:
        """Append to independent tables concurrently and return the stored batches."""
        writes = (
            partial(self.append, *item, batch_id) for item in dfs_by_table.items()
        )
        return run_concurrently(self.spark, *writes)

    def read(self, table: TableSpec, otherwise: DataFrame | None = None) -> DataFrame:
        """Read the table's current data, or return ``otherwise`` if it has never been written."""
        if path := self._current_path(table):
            return self._scan(table, path)
        if otherwise is None:
            raise LookupError(f"{table.name} has not been written to {self.location}")
        return otherwise

    def read_batch(self, table: TableSpec, batch_id: int) -> DataFrame:
        """Read one batch partition without listing or opening any other."""
        return self._scan(
            table, f"{self._folder(table).path}/{_batch_partition_name(batch_id)}"
        )

    def register(self, table: TableSpec) -> str:
        """Register a stored table in the session catalog if needed, and return its SQL name."""
        if table.name not in self._schemas:
            self._schemas[table.name] = self.read(table).schema
            self.database.publish(
                table, self._schemas[table.name], self._current_path(table)
            )
        return self.database.name_of(table)

    def exists(self, table: TableSpec) -> bool:
        """Return whether the table has any committed write."""
        return self._current_path(table) is not None

    def has_batch(self, table: TableSpec, batch_id: int) -> bool:
        """Return whether the batch has been appended to the table."""
        return self._folder(table).has(_batch_partition_name(batch_id))

    def batch_count(self, table: TableSpec) -> int:
        """Return the number of batches appended to the table."""
        return self._folder(table).count_children(_batch_partition_name("*"))

    def path_of(self, table: TableSpec) -> str:
        """Return the directory containing the table's batch partitions or snapshots."""
        return self._folder(table).path

    def snapshot_number(self, table: TableSpec) -> int:
        """Return the table's latest snapshot number, or 0 if it has no snapshots."""
        return int((self._folder(table).last_child("v[0-9]*") or "v0")[1:])

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, which must stay with its output tables."""
        return f"{self.location}/checkpoints/{job_name}"

    def _folder(self, table: TableSpec) -> Folder:
        if table.name not in self._folders:
            self._folders[table.name] = Folder(
                self.spark, f"{self.location}/{table.name}"
            )
        return self._folders[table.name]

    def _current_path(self, table: TableSpec) -> str | None:
        folder = self._folder(table)
        if table.streamed:
            return (
                folder.path if folder.last_child(_batch_partition_name("*")) else None
            )
        snapshot_number = self.snapshot_number(table)
        return (
            f"{folder.path}/{_snapshot_name(snapshot_number)}"
            if snapshot_number
            else None
        )

    def _write(self, table: TableSpec, df: DataFrame, dir_name: str) -> str:
        folder = self._folder(table)
        staging_path = folder.new_child("_unfinished")
        df.write.parquet(staging_path, partitionBy=table.partition_by)
        folder.rename_own(staging_path, dir_name)
        self._schemas[table.name] = df.schema
        return f"{folder.path}/{dir_name}"

    def _scan(self, table: TableSpec, path: str) -> DataFrame:
        reader = self.spark.read
        if table.name in self._schemas:
            reader = reader.schema(self._schemas[table.name])
        df = reader.parquet(path)
        return df.drop(BATCH_COLUMN) if table.streamed else df


def _snapshot_name(number: int) -> str:
    return f"v{number:010d}"


def _batch_partition_name(batch_id: int | str) -> str:
    return f"{BATCH_COLUMN}={batch_id}"


def _to_absolute_path(location: str) -> str:
    """Make a path absolute, as the catalog and file writer resolve relative paths differently."""
    return location.rstrip("/") if ":" in location else os.path.abspath(location)
