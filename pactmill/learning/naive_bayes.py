"""Multinomial naive Bayes over hashed word features.

Training is a single aggregation that produces additive counts. Counts are stored per fold, so any
fold can be excluded without another pass over the texts. Labels are scored in blocks, so there is
no limit on the number of labels.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.matrices import quantise_weights, lookup_indices, to_numpy
from pactmill.functions.words import WordCounts, count_words, hash_words

FEATURES = 2**15

_SMOOTHING = 0.2

# Sentinel feature emitted once per example, so its total is the example count.
_EXAMPLE_COUNT_FEATURE = FEATURES


class NaiveBayes(NamedTuple):
    """Model for one label block: unnormalised log priors and feature-by-label log likelihoods."""

    labels: pa.Array
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def evidence(self, counts: WordCounts) -> np.ndarray:
        """Return a text-by-label matrix of log likelihoods, ignoring unseen features."""
        word_log_likelihoods = self.log_likelihoods[_hash_features(counts)].astype(
            np.float64
        )
        return counts.times(word_log_likelihoods, counts.count)


def count_features(examples: DataFrame) -> DataFrame:
    """Train on rows of ``fold``, ``label``, ``text`` and an integer ``weight``.

    Returns the model as a table, with one row of ``examples`` and word ``counts`` per fold and
    label.
    """
    schema = "fold int, label string, feature bigint, count bigint"
    batch_counts = examples.select("fold", "label", "text", "weight").mapInArrow(
        _count_batch_features, schema
    )
    totals = batch_counts.groupBy("fold", "label", "feature").agg(
        F.sum("count").alias("count")
    )
    return totals.groupBy("fold", "label").agg(
        F.expr(
            f"sum(count) FILTER (WHERE feature = {_EXAMPLE_COUNT_FEATURE}) AS examples"
        ),
        F.expr(
            f"collect_list((feature, count)) FILTER (WHERE feature != {_EXAMPLE_COUNT_FEATURE}) AS counts"
        ),
    )


def fit_blocks(
    model: DataFrame, excluded_folds: Sequence[int | None] = (None,)
) -> Iterator[list[NaiveBayes]]:
    """For each label block of a stored model, yield one classifier per ``excluded_folds`` entry.

    Scores are comparable across blocks. A label with no training examples is never predicted.
    """
    fold_features = (
        model.select("fold", F.explode("counts.feature").alias("feature"))
        .distinct()
        .toArrow()
    )
    labels = (
        row.label
        for row in model.select("label").distinct().sort("label").toLocalIterator()
    )
    while block := list(islice(labels, settings.LABELS_PER_BLOCK.value_for(model))):
        counts = model.where(F.col("label").isin(block)).toArrow()
        yield [
            _fit(
                pa.array(block),
                _exclude_fold(counts, fold),
                _exclude_fold(fold_features, fold)["feature"].unique(),
            )
            for fold in excluded_folds
        ]


def _exclude_fold(table: pa.Table, fold: int | None) -> pa.Table:
    return table if fold is None else table.filter(pc.not_equal(table["fold"], fold))


def _fit(labels: pa.Array, counts: pa.Table, known_features: pa.Array) -> NaiveBayes:
    feature_counts = np.zeros((FEATURES, len(labels)))
    example_counts = np.zeros(len(labels))
    for row, label_id in enumerate(lookup_indices(counts["label"], labels)):
        feature_ids, row_counts = map(to_numpy, counts["counts"][row].values.flatten())
        feature_counts[feature_ids, label_id] += row_counts
        example_counts[label_id] += counts["examples"][row].as_py()

    # Features unseen in training contribute zero, since smoothing them would favour rare labels.
    seen_features = np.sort(to_numpy(known_features))
    smoothed = feature_counts[seen_features] + _SMOOTHING
    log_likelihoods = np.zeros(feature_counts.shape, dtype=np.float32)
    log_likelihoods[seen_features] = quantise_weights(
        np.log(smoothed / smoothed.sum(axis=0))
    )
    with np.errstate(divide="ignore"):
        return NaiveBayes(labels, np.log(example_counts), log_likelihoods)


def _hash_features(counts: WordCounts) -> np.ndarray:
    return (hash_words(counts.vocabulary) % FEATURES).astype(np.int64)


def _count_batch_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = count_words(batch["text"])
        weights = to_numpy(batch["weight"])
        label_ids = lookup_indices(batch["label"], batch["label"])
        group_keys = (
            to_numpy(batch["fold"]).astype(np.int64) * batch.num_rows + label_ids
        )
        _, first_rows, group_ids = np.unique(
            group_keys, return_index=True, return_inverse=True
        )

        text_ids = np.concatenate([counts.text, np.arange(batch.num_rows)])
        feature_ids = np.concatenate(
            [
                _hash_features(counts)[counts.word],
                np.full(len(group_ids), _EXAMPLE_COUNT_FEATURE),
            ]
        )
        weighted_counts = np.concatenate([counts.count * weights[counts.text], weights])
        keys, key_indices = np.unique(
            group_ids[text_ids] * (FEATURES + 1) + feature_ids, return_inverse=True
        )
        key_groups, key_features = np.divmod(keys, FEATURES + 1)
        yield (
            batch.select(["fold", "label"])
            .take(first_rows[key_groups])
            .append_column("feature", pa.array(key_features))
            .append_column(
                "count",
                pa.array(np.bincount(key_indices, weighted_counts).astype(np.int64)),
            )
        )
