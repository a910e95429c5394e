"""Embed texts as unit vectors using a caller-supplied model or an offline default."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import normalise_rows, to_numpy, to_vectors
from pactmill.functions.words import count_words, hash_words

# Word weights are capped at this length. Short words tend to be common, so length approximates IDF
# without making a vector depend on the rest of the corpus.
_FULL_WEIGHT_LENGTH = 8


class Embedder(NamedTuple):
    """An embedding model. ``encode`` maps an Arrow text array to vectors of length ``dimension``.

    It runs on the executors and receives only distinct, non-null texts. A zero vector means that
    the model has no embedding for the text.
    """

    model_id: str
    encode: Callable[[pa.Array], np.ndarray]
    dimension: int


def _project_words(texts: pa.Array) -> np.ndarray:
    """Compute a random projection of word counts, using each word's 64 hash bits as signs."""
    counts = count_words(texts)
    bits = np.unpackbits(hash_words(counts.vocabulary).view(np.uint8)).reshape(-1, 64)
    weights = np.minimum(
        to_numpy(pc.utf8_length(counts.vocabulary)), _FULL_WEIGHT_LENGTH
    )
    return counts.times(
        2 * bits.astype(np.float32) - 1, counts.count * weights[counts.word]
    )


# Requires no model files. Captures lexical overlap, not semantic similarity.
HASHED_WORDS = Embedder("hashed-words-64-v1", _project_words, 64)


def embed_text(
    df: DataFrame, text_column: str = "chunk_text", embedder: Embedder = HASHED_WORDS
) -> DataFrame:
    """Add the text's unit vector as ``embedding`` (null if it has none) and the ``model_id``.

    If the model raises or returns non-finite values for a text, the row gets an
    ``embedding_error`` and the job continues. Vectors of the wrong dimension fail the job.
    """

    def embed_batch(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        matrix, errors = _encode_with_error_isolation(embedder, dict_encoded.dictionary)
        for row in np.flatnonzero(~np.isfinite(matrix).all(axis=1)):
            matrix[row], errors[row] = 0, "the vector is not finite"
        vectors = to_vectors(
            normalise_rows(matrix).astype(np.float32), missing=~matrix.any(axis=1)
        )
        arrays = [vectors, pa.array(errors, pa.string())]
        return pa.StructArray.from_arrays(arrays, ["vector", "error"]).take(
            dict_encoded.indices
        )

    # Marked non-deterministic only so that a later filter cannot make Spark call the model twice.
    result = F.arrow_udf(
        embed_batch, "vector array<float>, error string"
    ).asNondeterministic()(text_column)
    columns = {
        "embedding": F.col("_outcome.vector"),
        "model_id": F.lit(embedder.model_id),
        "embedding_error": F.col("_outcome.error"),
    }
    return df.withColumn("_outcome", result).withColumns(columns).drop("_outcome")


def _encode_with_error_isolation(
    embedder: Embedder, texts: pa.Array
) -> tuple[np.ndarray, list[str | None]]:
    """Return a vector and optional error per text, bisecting failed batches to isolate failures."""
    shape = (len(texts), embedder.dimension)
    try:
        matrix = (
            np.array(embedder.encode(texts), np.float64)
            if len(texts)
            else np.zeros(shape)
        )
    except Exception as exc:
        if len(texts) == 1:
            return np.zeros(shape), [f"{type(exc).__name__}: {exc}"]
        left, left_errors = _encode_with_error_isolation(
            embedder, texts[: len(texts) // 2]
        )
        right, right_errors = _encode_with_error_isolation(
            embedder, texts[len(texts) // 2 :]
        )
        return np.concatenate([left, right]), left_errors + right_errors
    if matrix.shape != shape:
        raise ValueError(
            f"{embedder.model_id} gave a matrix of {matrix.shape} instead of {shape}"
        )
    return matrix, [None] * len(texts)
