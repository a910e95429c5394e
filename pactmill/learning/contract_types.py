"""Contract type classifier trained on clause text.

Contracts are assigned to folds by path hash, and each is classified by a model trained on the other
folds. These out-of-fold predictions can flag a mislabelled type instead of just reproducing it.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import to_numpy, to_vectors
from pactmill.functions.scores import is_confident
from pactmill.functions.text import ascii_lower, strip_whitespace
from pactmill.functions.vectors import vector_sum
from pactmill.functions.words import count_words
from pactmill.learning import naive_bayes
from pactmill.learning.evaluation import accuracy
from pactmill.operators.insights import most_frequent_value
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import drop_copies

FOLDS = 5


def get_known_types(elements: DataFrame) -> DataFrame:
    """Return each contract's most frequent extracted type, trimmed and lowercased; null if none."""
    extracted_types = _select_kept_elements(
        elements, "extracted_fields.contract_type AS stated"
    )
    type_counts = extracted_types.groupBy("path", "stated").count()
    normalised_type = F.nullif(
        ascii_lower(strip_whitespace("stated")), F.lit("")
    ).alias("stated")
    votes = type_counts.groupBy("path", normalised_type).agg(
        F.sum("count").alias("votes")
    )
    return votes.groupBy("path").agg(
        most_frequent_value(F.col("stated")).alias("known_type")
    )


def get_labelled_clauses(elements: DataFrame, known_types: DataFrame) -> DataFrame:
    """Return each confident element's ``text`` with its contract's ``fold`` and type ``label``."""
    labels = known_types.withColumnRenamed("known_type", "label")
    clauses = skew_join(
        _select_kept_elements(elements, "content_text AS text"),
        labels,
        ["path"],
        profile=elements,
    )
    return clauses.withColumn("fold", F.pmod(F.xxhash64("path"), FOLDS).cast("int"))


def train(clauses: DataFrame) -> DataFrame:
    """Train on the clauses of all contracts with a known type and return the model table."""
    examples = clauses.where("label IS NOT NULL").withColumn("weight", F.lit(1))
    return naive_bayes.count_features(examples)


def predict(
    clauses: DataFrame, model: DataFrame, cross_fitted: bool = True
) -> DataFrame:
    """Return the ``predicted_type`` for each path. Disable ``cross_fitted`` for unseen contracts.

    Log likelihoods are additive over clauses, so each batch emits partial sums per contract and no
    task needs to hold an entire contract.
    """
    excluded_folds = range(FOLDS) if cross_fitted else [None] * FOLDS
    blocks = [
        _predict_label_block(clauses, fold_models)
        for fold_models in naive_bayes.fit_blocks(model, excluded_folds)
    ]
    if not blocks:
        return clauses.selectExpr("path", "string(NULL) AS predicted_type").limit(0)
    best_label = F.min(F.when(F.col("cost") < float("inf"), F.struct("cost", "label")))[
        "label"
    ]
    return (
        reduce(DataFrame.union, blocks)
        .groupBy("path")
        .agg(best_label.alias("predicted_type"))
    )


def out_of_fold_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of out-of-fold predictions for contracts with a known type."""
    labelled = predictions.where("known_type IS NOT NULL")
    return accuracy(labelled, F.expr("predicted_type = known_type"))


def _select_kept_elements(elements: DataFrame, column_expr: str) -> DataFrame:
    """Filter elements by confidence, deduplicate them, and select ``path`` and ``column_expr``."""
    confident_elements = elements.where(is_confident()).selectExpr(
        "element_id", "path", column_expr
    )
    return drop_copies(confident_elements, "element_id").drop("element_id")


def _predict_label_block(
    clauses: DataFrame, fold_models: list[naive_bayes.NaiveBayes]
) -> DataFrame:
    """Return each path's top ``label`` in one block, with its negated log score as ``cost``."""
    labels = fold_models[0].labels.to_pylist()

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_paths(batch, fold_models)

    log_priors = F.array(*(F.lit(model.log_priors) for model in fold_models))[
        F.col("fold")
    ]
    path_costs = (
        clauses.select("path", "fold", "text")
        .mapInArrow(score_batches, "path string, fold int, evidence array<double>")
        .groupBy("path")
        .agg(
            F.min("fold").alias("fold"),
            vector_sum("evidence", len(labels)).alias("evidence"),
        )
        .withColumn(
            "costs",
            F.zip_with(
                "evidence", log_priors, lambda log_lik, log_prior: -log_lik - log_prior
            ),
        )
        .withColumn("cost", F.array_min("costs"))
    )
    best_position = F.array_position("costs", F.col("cost")).cast("int")
    return path_costs.select(
        "path", "cost", F.element_at(F.lit(labels), best_position).alias("label")
    )


def _score_paths(
    batch: pa.RecordBatch, fold_models: list[naive_bayes.NaiveBayes]
) -> Iterator[pa.RecordBatch]:
    """Group the batch's word counts by path and score each path with its fold's model."""
    paths = batch["path"].dictionary_encode()
    counts = count_words(batch["text"])
    path_ids = to_numpy(paths.indices)
    clause_folds = to_numpy(batch["fold"])
    for fold, model in enumerate(fold_models):
        in_fold = clause_folds == fold
        fold_counts = counts.where(in_fold[counts.text])
        log_likelihoods = model.evidence(
            fold_counts._replace(
                texts=len(paths.dictionary), text=path_ids[fold_counts.text]
            )
        )
        fold_path_ids = np.unique(path_ids[in_fold])
        yield pa.record_batch(
            {
                "path": paths.dictionary.take(fold_path_ids),
                "fold": np.full(len(fold_path_ids), fold, dtype=np.int32),
                "evidence": to_vectors(log_likelihoods[fold_path_ids]),
            }
        )
