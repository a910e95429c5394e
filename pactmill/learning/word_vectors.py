"""Text embeddings trained on the portfolio with latent semantic analysis (LSA).

The top components of the TF-IDF matrix come from a randomised Nystrom sketch of its Gram matrix
(Halko, Martinsson and Tropp, 2011), which needs only one scan. Feature hashing bounds the model
size without dropping any words.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import (
    quantise_weights,
    lookup_indices,
    sparse_product,
    to_matrix,
    to_numpy,
    to_vectors,
)
from pactmill.functions.vectors import is_valid_vector, vector_sum
from pactmill.functions.words import WordCounts, count_words, hash_words
from pactmill.learning.evaluation import accuracy
from pactmill.operators.embedding import Embedder, embed_text
from pactmill.operators.neighbours import find_nearest_other_owners
from pactmill.scale.ordering import drop_copies
from pactmill.sources.scratch import checkpoint

LEARNED_DIMENSION = 32
FEATURES = 2**15

_SKETCH_DIRECTIONS = 64

# A small random component gives every word a nonzero vector, even with no weight in the top components.
_SELF_WEIGHT = 2**-12


def select_texts_with_letters(elements: DataFrame) -> DataFrame:
    """Select element texts that contain an ASCII letter, deduplicated by ``element_id``."""
    texts = elements.selectExpr("element_id", "content_text AS text")
    return drop_copies(texts.where(F.col("text").rlike("[A-Za-z]")), "element_id")


def train(texts: DataFrame) -> DataFrame:
    """Train the LSA model and return one ``vector`` per hashed ``feature`` seen in the texts."""
    frequencies = texts.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, texts bigint"
    )
    frequencies = frequencies.groupBy("feature").agg(F.sum("texts").alias("texts"))
    frequencies = frequencies.toArrow().sort_by("feature")
    # The first row is the total text count. Adding 1 keeps the IDF nonzero for a word in every text.
    doc_counts = to_numpy(frequencies["texts"])
    vocabulary = frequencies["feature"][1:].combine_chunks()
    idf = np.log((doc_counts[:1] + 1) / doc_counts[1:])

    vectors = np.zeros((len(vocabulary), LEARNED_DIMENSION))
    if len(vocabulary):
        shape = (len(vocabulary), _SKETCH_DIRECTIONS)
        random_matrix = np.random.default_rng(0).standard_normal(
            shape, dtype=np.float32
        )
        sketch = _multiply_by_gram_matrix(texts, vocabulary, idf, random_matrix)
        components = _principal_directions(random_matrix, sketch)[:, :LEARNED_DIMENSION]
        vectors[:, : components.shape[1]] = quantise_weights(components * idf[:, None])
        vectors += _SELF_WEIGHT * np.sign(random_matrix[:, :LEARNED_DIMENSION])
    model = pa.table(
        {"feature": vocabulary, "vector": to_vectors(vectors.astype(np.float32))}
    )
    return texts.sparkSession.createDataFrame(model).coalesce(1)


def load_embedder(model: DataFrame) -> Embedder:
    """Build an embedder for both chunks and questions from a stored model."""
    table = model.toArrow().sort_by("feature")
    vocabulary = table["feature"].combine_chunks()
    vectors = to_matrix(table["vector"]).reshape(-1, LEARNED_DIMENSION)

    def encode(texts: pa.Array) -> np.ndarray:
        counts = _count_known_words(texts, vocabulary)
        return counts.times(vectors, np.ones(len(counts.word)))

    digest = hashlib.sha256(vectors.tobytes()).hexdigest()
    return Embedder(f"portfolio-lsa-{digest[:12]}", encode, LEARNED_DIMENSION)


def embed_texts(texts: DataFrame, embedder: Embedder) -> DataFrame:
    """Return each element's ``embedding``, or a zero vector if all its words are out of vocabulary."""
    zero_vector = F.array_repeat(F.lit(0).cast("float"), LEARNED_DIMENSION)
    embedded = embed_text(texts, "text", embedder)
    return embedded.select(
        "element_id", F.coalesce("embedding", zero_vector).alias("embedding")
    )


def neighbour_agreement(embeddings: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure how often a labelled element's nearest labelled neighbour has the same clause type.

    The cell-based neighbour search is approximate, so the result is flagged ``is_estimate``. A zero
    vector has no neighbour and counts as incorrect.
    """
    clause_types = (
        labels.where("clause_type IS NOT NULL")
        .groupBy(F.col("element_id").alias("owner"))
        .agg(F.min_by("clause_type", "label_id").alias("label"))
    )
    labelled = embeddings.withColumnRenamed("element_id", "owner").join(
        clause_types, "owner"
    )
    labelled = checkpoint(
        labelled.withColumn("placed", is_valid_vector("embedding", LEARNED_DIMENSION))
    )
    nearest = find_nearest_other_owners(
        labelled.where("placed").select("owner", "embedding"), 1
    )
    examples = labelled.selectExpr("owner AS asker", "label").join(
        nearest, "asker", "left"
    )
    # Aggregate before the join to avoid skew: a boilerplate clause can be the neighbour of many elements.
    label_counts = examples.groupBy("owner", "label").count()
    predictions = label_counts.join(
        labelled.selectExpr("owner", "label AS guess"), "owner", "left"
    )
    agreement = accuracy(predictions, F.expr("guess = label"), F.col("count"))
    return agreement.withColumn("is_estimate", F.lit(True))


def _count_hashed_words(texts: pa.Array) -> WordCounts:
    """Count the words that contain a letter, replacing each word with its hashed feature index."""
    counts = count_words(texts)
    has_letter = to_numpy(pc.match_substring_regex(counts.vocabulary, r"\p{L}"))
    features = pa.array((hash_words(counts.vocabulary) % FEATURES).astype(np.int64))
    return counts._replace(vocabulary=features).where(has_letter[counts.word])


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency per batch, with the total text count as feature -1."""
    for batch in batches:
        counts = _count_hashed_words(batch["text"])
        text_feature_keys = np.unique(
            counts.text * FEATURES + to_numpy(counts.vocabulary)[counts.word]
        )
        features, doc_counts = np.unique(
            text_feature_keys % FEATURES, return_counts=True
        )
        columns = [np.append(features, -1), np.append(doc_counts, counts.texts)]
        yield pa.record_batch(columns, ["feature", "texts"])


def _count_known_words(texts: pa.Array, vocabulary: pa.Array) -> WordCounts:
    """Count words against the training features, dropping out-of-vocabulary words."""
    counts = _count_hashed_words(texts)
    word_indices = lookup_indices(counts.vocabulary, vocabulary)[counts.word]
    return counts._replace(vocabulary=vocabulary, word=word_indices).where(
        word_indices >= 0
    )


def _principal_directions(random_matrix: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Approximate the Gram matrix's eigenvectors from its sketch, largest eigenvalue first."""
    eigenvalues, eigenvectors = np.linalg.eigh(random_matrix.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    variances, rotation = np.linalg.eigh(factor.T @ factor)
    return (factor @ rotation / np.sqrt(variances))[:, ::-1]


def _multiply_by_gram_matrix(
    texts: DataFrame, vocabulary: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where the rows of X are the texts' L2-normalised TF-IDF vectors."""

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for batch in batches:
            counts = _count_known_words(batch["text"], vocabulary)
            weights = idf[counts.word]
            weights /= np.sqrt(counts.per_text(weights**2))[counts.text]
            projected = counts.times(basis, weights)
            product += sparse_product(
                counts.word, counts.text, weights, len(basis), projected
            )
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"word": nonzero_rows, "part": to_vectors(product[nonzero_rows])}
        )

    totals = (
        texts.select("text")
        .mapInArrow(multiply_partition, "word bigint, part array<double>")
        .groupBy("word")
        .agg(vector_sum("part", basis.shape[1]).alias("total"))
        .toArrow()
    )
    product = np.zeros(basis.shape)
    product[to_numpy(totals["word"])] = to_matrix(totals["total"])
    return product
