"""Conversions between Arrow vector columns and NumPy matrices, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Sparse entries multiplied per chunk, sized so the matching dense rows fit in the CPU cache.
_MAX_STACKED_ENTRIES = 2_048


def iter_chunks(
    values: np.ndarray | pa.Array, size: int
) -> Iterator[np.ndarray | pa.Array]:
    """Yield consecutive chunks of at most ``size`` values."""
    return (values[start : start + size] for start in range(0, len(values), size))


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Stack non-null vectors of equal size as the rows of a float64 matrix."""
    values = to_numpy(pc.list_flatten(vectors)).astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to a list column, using ``missing`` as the null mask."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. All-zero rows are unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def to_unit_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Stack vectors into a matrix with L2-normalised rows."""
    return normalise_rows(to_matrix(vectors))


def quantise_weights(weights: np.ndarray) -> np.ndarray:
    """Round model weights to multiples of 2**-16 so their sums are exact in any order.

    This gives identical texts identical results regardless of batching.
    """
    return np.rint(weights * 2**16) / 2**16


def sparse_product(
    row: np.ndarray,
    column: np.ndarray,
    values: np.ndarray,
    num_rows: int,
    dense: np.ndarray,
) -> np.ndarray:
    """Multiply a sparse matrix in coordinate (COO) format by a dense matrix.

    Rows with the same number of entries are batched to reduce the number of NumPy calls.
    """
    row_order = np.argsort(row, kind="stable")
    sizes = np.bincount(row, minlength=num_rows)
    column = column[row_order]
    values = values[row_order].astype(dense.dtype)
    offsets = np.cumsum(sizes) - sizes
    size_order = np.argsort(sizes)
    product = np.empty((num_rows, dense.shape[1]), dense.dtype)
    for same_size_rows in np.split(size_order, find_run_starts(sizes[size_order]))[1:]:
        size = sizes[same_size_rows[0]]
        for chunk in iter_chunks(
            same_size_rows, _MAX_STACKED_ENTRIES // (size + 1) + 1
        ):
            indices = offsets[chunk, None] + np.arange(size)
            product[chunk] = (
                values[indices][:, None] @ dense.take(column[indices], axis=0)
            )[:, 0]
    return product


def sum_by_group(
    matrix: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum matrix rows by group ID. IDs range from 0 to ``num_groups`` - 1."""
    return sparse_product(
        group_ids,
        np.arange(len(group_ids)),
        np.ones(len(group_ids)),
        num_groups,
        matrix,
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` over all starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def lookup_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return each value's first index in ``value_set``, or -1 if it is missing or null."""
    return to_numpy(pc.index_in(values, value_set, skip_nulls=True).fill_null(-1))


def equality_matrix(left: ArrowColumn, right: ArrowColumn) -> np.ndarray:
    """Return a left-by-right matrix of pairwise equality. Nulls never match."""
    left_codes = lookup_indices(left, left)
    right_codes = lookup_indices(right, left)
    return np.where(left_codes < 0, -2, left_codes)[:, None] == right_codes
