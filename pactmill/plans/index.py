"""Jobs that build, sync, validate and partition the search index."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.matrices import to_vectors
from pactmill.operators import cells, indexing
from pactmill.operators.cell_search import CellIndex, build_cell_index
from pactmill.operators.chunks import CHUNK_COLUMNS, build_chunks
from pactmill.operators.embedding import HASHED_WORDS, Embedder, embed_text
from pactmill.operators.neighbours import estimate_nprobe
from pactmill.operators.stored_index import read_clause_entries
from pactmill.operators.vector_search import filter_valid_vectors
from pactmill.parallelism import tasks_for_sorting
from pactmill.scale.joins import repartitioned_join
from pactmill.sources import tables
from pactmill.sources.scratch import checkpoint
from pactmill.sources.warehouse import Warehouse

MAX_INDEX_CELLS = 256


def rebuild_index(
    elements: DataFrame, warehouse: Warehouse, embedder: Embedder = HASHED_WORDS
) -> DataFrame:
    """Rebuild the index from all cleaned clauses, and return its searchable chunks."""
    entries = indexing.as_entries(embed_text(build_chunks(elements), embedder=embedder))
    return indexing.searchable(
        warehouse.replace(tables.CLAUSE_INDEX, entries), embedder.model_id
    )


def import_index(
    index: DataFrame, warehouse: Warehouse, embedder: Embedder = HASHED_WORDS
) -> None:
    """Seed the index table from an external index and any streamed chunks, unless it exists."""
    if not warehouse.exists(tables.CLAUSE_INDEX):
        entries = read_clause_entries(
            warehouse, embedder.model_id, indexing.as_entries(index)
        )
        warehouse.replace(tables.CLAUSE_INDEX, entries)


def sync_index(
    elements: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder = HASHED_WORDS,
    start: DataFrame | None = None,
) -> DataFrame:
    """Sync the index with the cleaned clauses, and return each chunk with its ``action``.

    ``start`` seeds the index if it does not exist yet. Unchanged chunks keep their embeddings.
    The index is replaced atomically, so an interrupted run is safe to retry.
    """
    start = None if start is None else indexing.as_entries(start)
    entries = read_clause_entries(warehouse, embedder.model_id, start)
    if entries is None:
        raise LookupError(f"there is no index to sync in {warehouse.location}")
    num_partitions = tasks_for_sorting(elements, entries)
    plan = warehouse.replace(
        tables.INDEX_SYNC, indexing.plan_sync(elements, entries, num_partitions)
    )
    synced = indexing.apply_plan(plan, elements, entries, embedder, num_partitions)
    stored = warehouse.replace(tables.CLAUSE_INDEX, synced).select(
        *CHUNK_COLUMNS, "deleted"
    )
    return (
        repartitioned_join(stored, plan, "chunk_id", "left", num_partitions)
        .where("NOT deleted OR action = 'delete'")
        .selectExpr(*CHUNK_COLUMNS, "coalesce(action, 'keep') AS action")
    )


def quarantine_invalid_chunks(index: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine table with the invalid index entries and their ``problems``."""
    quarantine_table = tables.get_quarantine_table(tables.CLAUSE_INDEX)
    return warehouse.replace(quarantine_table, indexing.find_invalid_entries(index))


def partition_index(
    index: DataFrame, warehouse: Warehouse, max_cells: int = MAX_INDEX_CELLS
) -> DataFrame:
    """Write the n valid chunks partitioned into about sqrt(n) cells, along with the centroids."""
    valid_chunks = filter_valid_vectors(index)
    vectors = checkpoint(valid_chunks.select("embedding"))
    num_rows = vectors.count()
    cell_model = cells.train_cells(
        vectors, num_rows, min(math.isqrt(num_rows), max_cells)
    )
    means = cell_model.means[:num_rows]
    centroids = pa.table(
        {"cell": np.arange(len(means), dtype=np.int32), "centre": to_vectors(means)}
    )
    assigned_chunks = cells.with_cell(
        valid_chunks, cell_model.anchors, cell_model.means
    )
    partitioned_index, _ = warehouse.replace_all(
        {
            tables.INDEX_BY_CELL: _repartition_by_cell(
                assigned_chunks, cell_model.sizes
            ),
            tables.CELL_CENTRES: warehouse.spark.createDataFrame(centroids).coalesce(1),
        }
    )
    return partitioned_index


def store_cell_index(
    chunks: DataFrame, requests: DataFrame, warehouse: Warehouse
) -> CellIndex:
    """Write ``select_candidate_chunks`` output partitioned by cell for approximate search.

    The number of cells to probe (nprobe) is estimated from ``requests``, a sample of
    ``deduplicate_requests`` output. It is also stored, so later searches read only those cells.
    """

    def write_members(members: DataFrame, sizes: np.ndarray) -> DataFrame:
        return warehouse.replace(
            tables.SEARCH_MEMBERS, _repartition_by_cell(members, sizes)
        )

    cell_index = build_cell_index(chunks, write_members)
    nprobe = estimate_nprobe(cell_index, requests)
    cell_metadata = warehouse.spark.createDataFrame(cell_index.cells).coalesce(1)
    warehouse.replace(
        tables.SEARCH_CELLS, cell_metadata.withColumn("visits", F.lit(nprobe))
    )
    return cell_index._replace(visits=nprobe)


def load_cell_index(warehouse: Warehouse) -> CellIndex:
    """Load the index written by ``store_cell_index``."""
    cell_metadata = warehouse.read(tables.SEARCH_CELLS).toArrow()
    nprobe = max(cell_metadata["visits"].to_pylist(), default=1)
    return CellIndex(
        warehouse.read(tables.SEARCH_MEMBERS), cell_metadata.drop("visits"), nprobe
    )


def _repartition_by_cell(df: DataFrame, sizes: np.ndarray) -> DataFrame:
    """Repartition by cell for writing, salting into buckets of at most a quarter partition."""
    num_partitions = settings.SHUFFLE_PARTITIONS.value_for(df)
    salt_buckets = (4 * num_partitions * sizes // max(sizes.sum(), 1)).astype(int) + 1
    salt = F.expr(
        f"pmod(hash(chunk_id), array({', '.join(map(str, salt_buckets))})[cell])"
    )
    return df.repartition("cell", salt)
