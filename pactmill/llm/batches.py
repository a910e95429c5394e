"""Helpers for passing texts to Python tasks in small Arrow batches, plus shared NumPy utilities."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import find_run_starts

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# An odd multiplier with well-mixed bits: 2**32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless it is already configured, and return ``df``.

    A task's working arrays take several times the batch size, so Spark's default is too large.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_ids_and_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text`` as input for a Python task."""
    columns = F.col("doc_id").cast("bigint").alias("doc_id"), to_utf8_bytes(
        "text"
    ).alias("text")
    return limit_arrow_batch_size(documents).select(*columns)


def iter_slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = find_run_starts(
        np.cumsum(lengths, dtype=np.int64) // target_bytes
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def to_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and each text's offset."""
    decoded = [text.decode(errors="replace") + " " for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return code_points, counts_to_offsets([len(text) for text in decoded])[:-1]


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit polynomial hash of every sliding window of ``width`` values."""
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint32)
    for shift in range(width):
        hashes += values[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts`` in an array of ``total`` elements."""
    return np.diff(starts, append=total)


def reduce_over_runs(
    reducer: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for every element of that run."""
    return np.repeat(reducer.reduceat(values, starts), run_lengths(starts, len(values)))


def runs_to_lists(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
