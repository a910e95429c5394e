"""A merge-on-read view of a warehouse's search index across batch and streaming writes.

Batch jobs overwrite the index. Between runs, streams write new chunks and changes to separate
tables, tagged with the snapshot they apply to. The next snapshot supersedes those rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.operators.indexing import as_entries, is_searchable
from pactmill.scale.ordering import top_n_per_group
from pactmill.sources import tables
from pactmill.sources.catalog import TableSpec
from pactmill.sources.scratch import stage
from pactmill.sources.warehouse import Warehouse


def read_index(warehouse: Warehouse, model_id: str) -> DataFrame | None:
    """Read all non-deleted entries, including those from landed files.

    Chunks that a stream has embedded with ``model_id`` carry that vector. Others keep their
    existing model, so a search can count how many it has to exclude. Returns None if no write
    has completed yet.
    """
    entries = read_clause_entries(warehouse, model_id)
    if warehouse.exists(tables.FOLDER_CHUNKS):
        file_entries = as_entries(warehouse.read(tables.FOLDER_CHUNKS))
        entries = file_entries if entries is None else entries.union(file_entries)
    return None if entries is None else entries.where("NOT deleted")


def read_clause_entries(
    warehouse: Warehouse, model_id: str | None = None, start: DataFrame | None = None
) -> DataFrame | None:
    """Read the latest snapshot and upsert the chunks added for a model and any later changes.

    Falls back to ``start`` if there is no snapshot. Deleted chunks are included. Returns None if
    none of these sources exist.
    """
    has_snapshot = warehouse.exists(tables.CLAUSE_INDEX)
    entries = warehouse.read(tables.CLAUSE_INDEX) if has_snapshot else start
    if model_id and warehouse.exists(
        added_table := tables.get_added_chunks_table(model_id)
    ):
        # A stream never adds a chunk that is already searchable with its model in the snapshot,
        # so the lookup of replaced ids can skip row groups of such chunks via Parquet statistics.
        replaceable = (
            entries.where(~is_searchable(model_id)) if has_snapshot else entries
        )
        entries = _upsert_entries(
            entries, _read_since_snapshot(warehouse, added_table), replaceable
        )
    if warehouse.exists(tables.CHANGED_CHUNKS):
        changes = _read_since_snapshot(warehouse, tables.CHANGED_CHUNKS)
        newest_first = [F.desc("committed_at"), F.desc("last_change_id")]
        latest_changes = top_n_per_group(
            changes, ["chunk_id"], newest_first, 1, "rank"
        ).drop("rank")
        entries = _upsert_entries(entries, latest_changes, replaceable=entries)
    return entries


def with_snapshot_number(
    entries: DataFrame, warehouse: Warehouse, number: int | None = None
) -> DataFrame:
    """Tag the entries a stream is about to write with the snapshot they apply to.

    Pass ``number`` to pin them to the snapshot they were checked against, even if it is replaced.
    """
    if number is None:
        number = warehouse.snapshot_number(tables.CLAUSE_INDEX)
    return as_entries(entries).withColumn("snapshot", F.lit(number))


def _upsert_entries(
    existing: DataFrame | None, updates: DataFrame, replaceable: DataFrame | None
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``chunk_id``.

    The replaced ids are computed first, using only the ids of the ``replaceable`` existing entries.
    As long as few are replaced, the existing texts and vectors are not shuffled, however many
    chunks have been added.
    """
    if existing is None:
        return updates
    replaced_ids = stage(
        replaceable.select("chunk_id").join(updates, "chunk_id", "left_semi")
    )
    return (
        existing.join(replaced_ids, "chunk_id", "left_anti")
        .select(existing.columns)
        .unionByName(updates)
    )


def _read_since_snapshot(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    snapshot_number = warehouse.snapshot_number(tables.CLAUSE_INDEX)
    return (
        warehouse.read(table)
        .where(F.col("snapshot") == snapshot_number)
        .drop("snapshot")
    )
