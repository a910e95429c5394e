"""Approximate nearest neighbour search for query sets that grow with the data, as chunks do.

This is an inverted file (IVF) index (Jégou, Douze and Schmid, 2011): vectors are clustered into up
to sqrt(n) cells and a query probes only its nearest cells. The number of probes is calibrated for
each index by running an exact search on a sample of the queries.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.matrices import (
    equality_matrix,
    lookup_indices,
    to_lists,
    to_numpy,
    to_vectors,
    to_unit_matrix,
)
from pactmill.operators.cells import iter_point_batches, train_cells, with_cell
from pactmill.scale.blocks import collect_sample
from pactmill.scale.ranking import Ranking, rank_all, rank_by_cell
from pactmill.sources.scratch import checkpoint

TARGET_RECALL = 0.97

# Shuffling a query to a cell costs about as much as scoring this many members there, so cells are
# made smaller only when needed to reach the minimum cell count.
_MIN_EFFICIENT_CELL_SIZE = 2_048
_MIN_CELLS = 64

_CALIBRATION_QUESTIONS = 384

_PROBE_PLAN_TYPE = "struct<cells: array<int>, examined: bigint>"

# Takes the sizes of each query's nearest cells (nearest first) and the queries, and returns a
# boolean mask of the cells to probe.
ProbeRule = Callable[[np.ndarray, pa.StructArray], np.ndarray]


class CellIndex(NamedTuple):
    """An IVF index: ``members`` holds vectors with their ``cell``, ``cells`` the non-empty cells.

    A member may have an ``owner``, such as its contract, and is excluded for queries with the same
    owner. Each cell has a ``centre``, a ``size``, and an ``owner`` if all its members share one.
    ``visits`` is the number of cells to probe per query, or None until calibrated.
    """

    members: DataFrame
    cells: pa.Table
    visits: int | None = None


def build_cell_index(
    vectors: DataFrame,
    persist: Callable[[DataFrame, np.ndarray], DataFrame] | None = None,
) -> CellIndex:
    """Cluster valid vectors into cells. The input must be stored or checkpointed.

    ``persist`` receives the members and the cell sizes. If omitted, the members are checkpointed.
    """
    row_count = vectors.count()
    max_efficient_cells = max(_MIN_CELLS, row_count // _MIN_EFFICIENT_CELL_SIZE)
    num_cells = min(
        math.isqrt(row_count),
        max_efficient_cells,
        settings.SEARCH_CELLS.value_for(vectors),
    )
    centroids, _, sizes = train_cells(vectors, row_count, num_cells)
    members = with_cell(vectors, centroids, centroids).drop("squared_distance")
    members = checkpoint(members) if persist is None else persist(members, sizes)

    non_empty = np.flatnonzero(sizes).astype(np.int32)
    cells = {
        "cell": non_empty,
        "size": sizes[non_empty].astype(int),
        "centre": to_vectors(centroids[non_empty]),
    }
    if "owner" in members.columns:
        sole_owner = F.when(F.min("owner") == F.max("owner"), F.min("owner")).alias(
            "owner"
        )
        cells["owner"] = (
            members.groupBy("cell").agg(sole_owner).toArrow().sort_by("cell")["owner"]
        )
    return CellIndex(members, pa.table(cells))


def search_cells(index: CellIndex, queries: DataFrame, ranking: Ranking) -> DataFrame:
    """Approximate ``rank_all`` by ranking only the members of each query's nearest cells.

    A query probes additional cells until ``k`` results are guaranteed, so it returns that many
    whenever the index has them.
    """
    num_probes = index.visits or estimate_probes_for_recall(index, queries, ranking)
    has_owners = "owner" in index.cells.column_names

    def select_probes(sizes: np.ndarray, query_batch: pa.StructArray) -> np.ndarray:
        min_results = np.ones_like(sizes) if has_owners else sizes
        prior_results = min_results.cumsum(axis=1) - min_results
        return (np.arange(sizes.shape[1]) < num_probes) | (
            prior_results < to_numpy(query_batch.field("k"))[:, None]
        )

    planned_queries = plan_probes(
        index, queries, select_probes, max(num_probes, ranking.max_k)
    )
    return probe_cells(index, planned_queries, ranking)


def plan_probes(
    index: CellIndex,
    queries: DataFrame,
    probe_rule: ProbeRule,
    max_probes: int | None = None,
) -> DataFrame:
    """Add each query's probe plan as ``itinerary``: its ``cells`` and ``examined`` member count.

    The rule selects from the ``max_probes`` nearest cells (all by default). The result is
    checkpointed.
    """
    if not index.cells.num_rows:
        return queries.withColumn(
            "itinerary", F.expr(f"CAST((array(), 0) AS {_PROBE_PLAN_TYPE})")
        )
    broadcast_cells = queries.sparkSession.sparkContext.broadcast(index.cells)
    max_probes = min(max_probes or index.cells.num_rows, index.cells.num_rows)

    def plan_sub_batch(
        query_batch: pa.StructArray, cells: pa.Table, centroids: np.ndarray
    ) -> pa.Array:
        distances = _cell_distances(query_batch, cells, centroids)
        nearest = np.argpartition(distances, max_probes - 1, axis=1)[:, :max_probes]
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
        )
        sizes = to_numpy(cells["size"])[nearest]
        probe_mask = probe_rule(sizes, query_batch) & np.isfinite(
            np.take_along_axis(distances, nearest, 1)
        )
        cell_ids = to_lists(
            to_numpy(cells["cell"])[nearest[probe_mask]], probe_mask.sum(axis=1)
        )
        examined_counts = sizes.sum(axis=1, where=probe_mask)
        return pa.StructArray.from_arrays(
            [cell_ids, examined_counts], ["cells", "examined"]
        )

    def plan_batch(query_batch: pa.Array) -> pa.Array:
        cells = broadcast_cells.value
        centroids = to_unit_matrix(cells["centre"])
        return pa.concat_arrays(
            [
                plan_sub_batch(batch, cells, centroids)
                for batch in iter_point_batches(query_batch, centroids)
            ]
        )

    probe_plan = F.arrow_udf(plan_batch, _PROBE_PLAN_TYPE)(F.struct("*"))
    return checkpoint(queries.withColumn("itinerary", probe_plan))


def probe_cells(
    index: CellIndex, planned_queries: DataFrame, ranking: Ranking
) -> DataFrame:
    """Rank the members of the cells in each query's probe plan. Other cells are not read."""
    probes = planned_queries.withColumn("cell", F.explode("itinerary.cells")).drop(
        "itinerary"
    )
    cell_ids = probes.select("cell").distinct().toArrow()["cell"].to_pylist()
    members = index.members.where(
        f"cell IN ({', '.join(map(str, cell_ids)) or 'NULL'})"
    )
    return rank_by_cell(members, probes, ranking)


def estimate_probes_for_recall(
    index: CellIndex, queries: DataFrame, ranking: Ranking
) -> int:
    """Return the minimum probes per query needed to reach ``TARGET_RECALL`` on a query sample."""
    sample = collect_sample(queries, queries.count(), _CALIBRATION_QUESTIONS)
    numbered_sample = sample.append_column(
        "sample_no", pa.array(np.arange(sample.num_rows))
    )
    exact_results = rank_all(
        index.members,
        queries.sparkSession.createDataFrame(numbered_sample),
        replace(ranking, question_key=("sample_no",), payload=("cell",)),
    ).toArrow()
    if not exact_results.num_rows:
        return 1
    query_batch = sample.to_struct_array().combine_chunks()
    distances = _cell_distances(
        query_batch, index.cells, to_unit_matrix(index.cells["centre"])
    )
    hits = zip(
        to_numpy(exact_results["sample_no"]),
        lookup_indices(exact_results["cell"], index.cells["cell"]),
    )
    required_probes = [
        np.count_nonzero(distances[row] <= distances[row, cell]) for row, cell in hits
    ]
    return int(np.quantile(required_probes, TARGET_RECALL, method="higher"))


def _cell_distances(
    query_batch: pa.StructArray, cells: pa.Table, centroids: np.ndarray
) -> np.ndarray:
    """Return query-by-cell distances (negated cosine), infinite where the two share an owner."""
    distances = -to_unit_matrix(query_batch.field("embedding")) @ centroids.T
    if "owner" in cells.column_names:
        np.putmask(
            distances,
            equality_matrix(query_batch.field("owner"), cells["owner"]),
            np.inf,
        )
    return distances
