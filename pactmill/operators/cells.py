"""K-means clustering of unit-normalised vectors into cells.

Centroids are initialised from a bounded sample, then refined by Lloyd iterations over all rows.
Each task emits one partial sum per cell, so an iteration shuffles no per-row data.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import (
    iter_chunks,
    sum_by_group,
    to_matrix,
    to_numpy,
    to_vectors,
    to_unit_matrix,
)
from pactmill.functions.vectors import vector_sum
from pactmill.scale.blocks import collect_sample

_SAMPLE_PER_CELL = 48
_MAX_SAMPLE_ROWS = 2**17
_SAMPLE_STEPS = 12

# Maximum number of entries in one point-by-centroid matrix.
_MATRIX_ENTRIES = 2**20

# K-means has converged when reassigning rows would reduce inertia by at most this fraction.
_CONVERGENCE_THRESHOLD = 0.01
_MAX_STEPS = 100


class Cells(NamedTuple):
    """K-means result: the assignment centroids (``anchors``) and each cell's mean and size."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def train_cells(vectors: DataFrame, row_count: int, num_cells: int) -> Cells:
    """Fit up to ``num_cells`` cells to the ``row_count`` valid embeddings of a stored DataFrame."""
    return _run_lloyd_iterations(
        vectors, _init_centroids(vectors, row_count, num_cells)
    )


def with_cell(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add each row's ``cell`` (nearest centroid) and ``squared_distance`` from the cell's mean."""
    broadcast_model = vectors.sparkSession.sparkContext.broadcast((centroids, means))

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        centroids, means = broadcast_model.value
        points = to_unit_matrix(embeddings)
        cell_ids = nearest_centre(points, centroids)
        squared_distance = np.square(points - means[cell_ids]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [cell_ids, squared_distance], ["cell", "squared_distance"]
        )

    assignment = F.arrow_udf(assign_cells, "cell int, squared_distance double")(
        "embedding"
    )
    return vectors.withColumn("placement", assignment).select(
        *vectors.columns, "placement.*"
    )


def nearest_centre(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    nearest = [
        (batch @ centroids.T - half_sq_norms).argmax(axis=1)
        for batch in iter_point_batches(points, centroids)
    ]
    return np.concatenate(nearest).astype(np.int32)


def iter_point_batches(
    points: np.ndarray | pa.Array, centroids: np.ndarray
) -> Iterator[np.ndarray | pa.Array]:
    """Split points into batches that keep each point-by-centroid matrix to a few megabytes."""
    return iter_chunks(points, _MATRIX_ENTRIES // len(centroids))


def _init_centroids(vectors: DataFrame, row_count: int, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` initial centroids to a sample of the valid embeddings."""
    if not row_count:
        return np.zeros((1, 1))
    vectors = vectors.select("embedding")
    sample_size = min(num_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE_ROWS)
    sample = to_unit_matrix(
        collect_sample(vectors, row_count, sample_size)["embedding"]
    )
    points, counts = _distinct_rows(sample)
    if len(points) < num_cells and len(sample) < row_count:
        # Duplicates dominate the sample, so also sample the distinct vectors to include rare ones.
        distinct = vectors.distinct()
        distinct_sample = to_unit_matrix(
            collect_sample(distinct, distinct.count(), sample_size)["embedding"]
        )
        points, counts = _distinct_rows(np.concatenate([sample, distinct_sample]))

    probabilities = counts / counts.sum()
    seed_indices = np.random.default_rng(0).choice(
        len(points), min(num_cells, len(points)), False, probabilities
    )
    centroids = points[seed_indices]
    weighted_points = points * counts[:, None]
    for _ in range(_SAMPLE_STEPS):
        cell_ids = nearest_centre(points, centroids)
        sizes = np.bincount(cell_ids, counts, minlength=len(centroids))
        centroids = _update_centroids(
            sum_by_group(weighted_points, cell_ids, len(centroids)), sizes, centroids
        )
    return centroids


def _run_lloyd_iterations(vectors: DataFrame, centroids: np.ndarray) -> Cells:
    """Run Lloyd iterations over all rows until reassignment reduces inertia by at most 1%."""
    sums, sizes = _cell_sums(vectors, centroids)
    for _ in range(_MAX_STEPS):
        means = _update_centroids(sums, sizes, centroids)
        inertia = _compute_inertia(sums, sizes, means)
        next_sums, next_sizes = _cell_sums(vectors, means)
        improvement = inertia - _compute_inertia(next_sums, next_sizes, means)
        if improvement <= _CONVERGENCE_THRESHOLD * inertia + 1e-9:
            return Cells(centroids, means, sizes)
        centroids = means
        sums = next_sums
        sizes = next_sizes
    raise RuntimeError(f"the cells have not settled after {_MAX_STEPS} steps")


def _cell_sums(
    vectors: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the unit vectors assigned to each centroid."""
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_centroids = broadcast_centroids.value
        sums = np.zeros_like(local_centroids)
        sizes = np.zeros(len(local_centroids), dtype=np.int64)
        for batch in batches:
            points = to_unit_matrix(batch["embedding"])
            cell_ids = nearest_centre(points, local_centroids)
            sums += sum_by_group(points, cell_ids, len(local_centroids))
            sizes += np.bincount(cell_ids, minlength=len(local_centroids))
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cell": non_empty,
                "size": sizes[non_empty],
                "sum": to_vectors(sums[non_empty]),
            }
        )

    totals = (
        vectors.select("embedding")
        .mapInArrow(sum_partition, "cell bigint, size bigint, sum array<double>")
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            vector_sum("sum", centroids.shape[1]).alias("sum"),
        )
        .toArrow()
    )
    sums = np.zeros_like(centroids)
    sizes = np.zeros(len(centroids))
    if totals.num_rows:
        non_empty = to_numpy(totals["cell"])
        sums[non_empty], sizes[non_empty] = to_matrix(totals["sum"]), to_numpy(
            totals["size"]
        )
    return sums, sizes


def _update_centroids(
    sums: np.ndarray, sizes: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the mean of each cell. Empty cells keep their previous centroid."""
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)


def _compute_inertia(
    sums: np.ndarray, sizes: np.ndarray, centroids: np.ndarray
) -> float:
    """Compute the total squared distance of unit vectors to their centroids from per-cell sums."""
    return float(
        sizes @ (1 + np.square(centroids).sum(axis=1)) - 2 * np.vdot(sums, centroids)
    )


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and their counts. Rows are compared as raw bytes for speed."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    _, first_indices, counts = np.unique(
        row_bytes, return_index=True, return_counts=True
    )
    return matrix[first_indices], counts
