"""Register stored tables in the catalog so that SQL users and dashboards can query them by name.

All tables are external: altering or dropping one never modifies its data files.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class TableSpec:
    """The name and metadata of a stored table.

    ``quality`` is its layer, such as bronze, silver or gold. A ``streamed`` table gets one new
    partition per batch. Other tables are fully overwritten, partitioned by ``partition_by`` if set.
    """

    name: str
    quality: str
    comment: str
    streamed: bool = False
    partition_by: str | None = None


class Database:
    """A database in the session catalog whose tables point to the folders of a warehouse."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark, self._name = spark, name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
        )

    def name_of(self, table: TableSpec) -> str:
        """Return the database-qualified table name."""
        return f"{self._name}.{table.name}"

    def describe(self, table: TableSpec) -> TableSpec:
        """Read a table's name, quality and comment from the catalog."""
        name = self.name_of(table)
        metadata = self._spark.catalog.getTable(name)
        quality = (
            self._spark.sql(f"SHOW TBLPROPERTIES {name} ('quality')").first().value
        )
        return TableSpec(metadata.name, quality, metadata.description)

    def publish(self, table: TableSpec, schema: StructType, path: str) -> None:
        """Create or update the external table at ``path`` and register all of its partitions."""
        name = self.name_of(table)
        if not (table.streamed or table.partition_by) and self._has_columns(
            name, schema
        ):
            self._spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}"
            )
            return

        columns = [
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        ]
        partition_spec = (
            f"{BATCH_COLUMN} bigint" if table.streamed else table.partition_by
        )
        if self._exists(name):
            self._spark.sql(f"DROP TABLE {name}")
        self._spark.sql(f"""
            CREATE TABLE {name} ({', '.join(columns)}) USING parquet
            {f'PARTITIONED BY ({partition_spec})' if partition_spec else ''}
            LOCATION {_quote_sql_string(path)} COMMENT {_quote_sql_string(table.comment)}
            TBLPROPERTIES (quality = {_quote_sql_string(table.quality)})""")
        if partition_spec:
            self._spark.catalog.recoverPartitions(name)

    def publish_batch(
        self, table: TableSpec, schema: StructType, path: str, batch_id: int
    ) -> None:
        """Register one batch partition of the streamed table at ``path``."""
        name = self.name_of(table)
        if self._exists(name):
            partition_spec = f"{BATCH_COLUMN} = {batch_id}"
            self._spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({partition_spec})"
            )
        else:
            self.publish(table, schema, path)

    def _exists(self, name: str) -> bool:
        if not self._spark.catalog.tableExists(name):
            return False
        if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by a table that this library did not make"
            )
        return True

    def _has_columns(self, name: str, schema: StructType) -> bool:
        expected = schema.simpleString()
        return (
            self._exists(name)
            and self._spark.table(name).schema.simpleString() == expected
        )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
