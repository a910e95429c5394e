"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

Heuristic labellers vote on every document, and Spark counts the distinct vote patterns. A label
model estimates each labeller's accuracy from those counts. Its posteriors are the soft labels for a
logistic regression over hashed words and word shapes, which also scores texts on which every
labeller abstains.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactmill.llm.batches import (
    HASH_MULTIPLIER,
    select_ids_and_bytes,
    limit_arrow_batch_size,
    runs_to_lists,
    to_utf8_bytes,
)
from pactmill.llm.label_model import LabelModel
from pactmill.llm.labellers import (
    LABELLERS,
    Labeller,
    Words,
    apply_labellers,
    build_character_kind_table,
)

FEATURE_BITS = 14

# Maximum training sample size for the classifier. The label model always uses all documents.
TRAINING_ROWS = 10_000

# Vote patterns are collected to the driver, and there can be up to 3 ** MAX_LABELLERS of them.
MAX_LABELLERS = 12

# Word count at which a text's features carry half the weight of a very long text's.
_HALF_EVIDENCE_WORDS = 12

_EPOCHS = 8
_MIN_STEPS = 400
_BATCH_ROWS = 64
_LEARNING_RATE = 8.0

_EXAMPLE_SCHEMA = "label double, features array<smallint>, values array<float>"
_MODEL_SCHEMA = "weights array<double>, bias double, accuracies map<string, double>"


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier and the estimated ``accuracies`` of its labellers."""

    weights: np.ndarray
    bias: float
    accuracies: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``, so that later crawls are scored consistently."""
        weights, bias, accuracies = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        if len(weights or ()) != 1 << FEATURE_BITS:
            raise ValueError(
                f"{path} holds no quality model of {1 << FEATURE_BITS} features"
            )
        return cls(np.array(weights), bias, accuracies)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        row = self.weights.tolist(), self.bias, self.accuracies
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        kind_table = build_character_kind_table()
        weights = self.weights
        bias = self.bias

        def score_words(words: Words) -> np.ndarray:
            rows, features, values = _extract_hashed_features(words)
            margins = np.bincount(rows, weights[features] * values, len(words.per_text))
            return _sigmoid(margins + bias) * (words.per_text > 0)

        @F.arrow_udf("double")
        def quality_scores(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_words(chunk) for chunk in Words.of(texts, kind_table)]
                )
            )

        return quality_scores(to_utf8_bytes(text))


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most ``training_rows``.

    Sampling uses a hash of ``doc_id``, so the model does not depend on partitioning. Duplicate
    rows are counted separately. Texts without words are excluded, and a model trained on empty
    input scores 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    texts = select_ids_and_bytes(documents)
    kind_table = build_character_kind_table()
    patterns, counts = _count_vote_patterns(texts, labellers, kind_table)
    label_model = LabelModel.fit(patterns, counts)

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            chunk for batch in batches for chunk in Words.of(batch["text"], kind_table)
        ):
            rows, features, values = _extract_hashed_features(words)
            starts = np.searchsorted(rows, np.arange(len(words.per_text)))
            examples = {
                "label": label_model.posterior(apply_labellers(words, labellers)),
                "features": runs_to_lists(features.astype(np.int16), starts),
                "values": runs_to_lists(values.astype(np.float32), starts),
            }
            yield pa.record_batch(examples).filter(words.per_text > 0)

    sample_key = F.pmod(
        F.xxhash64("doc_id", F.length("text")), F.lit(max(int(counts.sum()), 1))
    )
    examples = (
        texts.where(sample_key < training_rows)
        .select("text")
        .mapInArrow(build_examples, _EXAMPLE_SCHEMA)
    )
    sample = examples.orderBy(F.xxhash64("features", "values")).limit(training_rows)
    accuracies = zip(
        (labeller.name for labeller in labellers), label_model.accuracies.tolist()
    )
    return QualityModel(*_fit_logistic(sample.toArrow()), dict(accuracies))


def classify_documents(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and ``keep`` per row. The threshold is inclusive."""
    score = model.score("text").alias("quality_score")
    scored = limit_arrow_batch_size(documents).select("doc_id", score)
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``classify_documents`` would keep, preserving all columns."""
    return limit_arrow_batch_size(documents).where(model.score("text") >= threshold)


def _count_vote_patterns(
    texts: DataFrame, labellers: Sequence[Labeller], kind_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and the document count for each."""

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            chunk for batch in batches for chunk in Words.of(batch["text"], kind_table)
        ):
            votes = apply_labellers(words, labellers)[words.per_text > 0]
            yield pa.record_batch({"votes": pa.array(map(bytes, votes), pa.binary())})

    document_votes = texts.select("text").mapInArrow(compute_votes, "votes binary")
    pattern_counts = document_votes.groupBy("votes").count().toArrow().sort_by("votes")
    patterns = np.frombuffer(b"".join(pattern_counts["votes"].to_pylist()), np.int8)
    return patterns.reshape(-1, len(labellers)), pattern_counts["count"].to_numpy()


def _extract_hashed_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash words, word shapes and shape bigrams into sparse (row, feature, value) arrays.

    A long text's feature vector has nearly unit norm. A short text's has a smaller norm, which
    keeps its score close to the prior: the fraction of high-quality documents in the corpus.
    """
    is_repeat = words.hash == words.previous(words.hash)
    shapes = np.zeros(len(words.hash), np.uint32)
    for attribute in (
        words.kinds,
        words.first_kind,
        words.last_kind,
        words.length > 3,
        is_repeat,
    ):
        shapes = (shapes + attribute) * HASH_MULTIPLIER
    hashes = (words.hash, shapes, (words.previous(shapes) >> 7) + 1 + shapes)
    rows, features, counts = words.tally(
        *(h * HASH_MULTIPLIER >> (32 - FEATURE_BITS) for h in hashes)
    )
    n_words = words.per_text[rows]
    return (
        rows,
        features,
        np.sqrt(counts * n_words / len(hashes)) / (n_words + _HALF_EVIDENCE_WORDS),
    )


def _fit_logistic(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Minimise cross-entropy against the soft labels with mini-batch gradient descent.

    The bias is fixed at the prior log-odds of a high-quality document, which is the best estimate
    in the absence of features.
    """
    positives = examples["label"].to_numpy().sum()
    weights = np.zeros(1 << FEATURE_BITS)
    bias = np.log((positives + 1) / (len(examples) - positives + 1))
    batches = examples.combine_chunks().to_batches(_BATCH_ROWS)
    steps = max(_EPOCHS * len(batches), _MIN_STEPS) if len(examples) else 0
    for step in range(steps):
        batch = batches[step % len(batches)]
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["features"]).to_numpy()
        )
        features, values = (
            batch[name].flatten().to_numpy() for name in ("features", "values")
        )
        margins = np.bincount(rows, weights[features] * values, len(batch)) + bias
        errors = (_sigmoid(margins) - batch["label"].to_numpy()) / _BATCH_ROWS
        learning_rate = _LEARNING_RATE * (1 - step / steps)
        weights -= learning_rate * np.bincount(
            features, errors[rows] * values, len(weights)
        )
    return weights, float(bias)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
