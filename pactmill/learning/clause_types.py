"""Clause type classifier trained on manually labelled elements."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.text import has_content
from pactmill.functions.words import count_words
from pactmill.learning import naive_bayes
from pactmill.learning.evaluation import accuracy
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import drop_copies

# The top label in a block. ``cost`` is its negated log score, and ``mass`` is the block's total
# probability relative to that label's.
_CANDIDATE_TYPE = "struct<cost: double, label: string, mass: double>"


def train(elements: DataFrame, labels: DataFrame) -> DataFrame:
    """Train and return the model table, excluding elements with any held-out label."""
    train_labels = _count_labels(labels).join(
        _get_held_out_ids(labels), "element_id", "left_anti"
    )
    examples = skew_join(
        _select_element_texts(elements), train_labels, ["element_id"], profile=elements
    ).distinct()
    return naive_bayes.count_features(examples.withColumn("fold", F.lit(0)))


def predict(elements: DataFrame, model: DataFrame) -> DataFrame:
    """Return the predicted type and its probability for each distinct element with text."""
    return classify(
        drop_copies(_select_element_texts(elements), "element_id"), model
    ).drop("text")


def classify(df: DataFrame, model: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``predicted_type`` and ``probability`` to distinct rows; null if the model is empty."""
    candidates = [
        _predict_label_block(classifier, text_col)
        for (classifier,) in naive_bayes.fit_blocks(model)
    ]
    candidates = candidates or [F.lit(None).cast(_CANDIDATE_TYPE)]
    scored = reduce(
        DataFrame.union, (df.withColumn("best", F.array(col)) for col in candidates)
    )
    if len(candidates) > 1:
        sorted_candidates = F.sort_array(F.flatten(F.collect_list("best")))
        scored = scored.groupBy(df.columns).agg(sorted_candidates.alias("best"))
    total_mass = "aggregate(best, 0D, (sum, block) -> sum + block.mass * exp(best[0].cost - block.cost))"
    return scored.selectExpr(
        *df.columns,
        "best[0].label AS predicted_type",
        f"1 / {total_mass} AS probability",
    )


def mark_held_out(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag that is true for elements in the test set."""
    flagged = predictions.join(_get_held_out_ids(labels), "element_id", "left").fillna(
        False, "held_out"
    )
    return flagged.select("element_id", "held_out", "predicted_type", "probability")


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute accuracy on elements flagged ``held_out``, weighted by label count."""
    test_set = predictions.where("held_out").join(_count_labels(labels), "element_id")
    return accuracy(test_set, F.expr("predicted_type = label"), F.col("weight"))


def _predict_label_block(classifier: naive_bayes.NaiveBayes, text_col: str) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        scores = classifier.evidence(count_words(texts)) + classifier.log_priors
        max_scores = scores.max(axis=1)
        mass = np.exp(scores - max_scores[:, None]).sum(axis=1)
        labels = classifier.labels.take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [-max_scores, labels, mass], ["cost", "label", "mass"]
        )

    return F.arrow_udf(predict_batch, _CANDIDATE_TYPE)(text_col)


def _select_element_texts(elements: DataFrame) -> DataFrame:
    non_blank = elements.where(has_content("content_text"))
    return non_blank.selectExpr("element_id", "content_text AS text")


def _count_labels(labels: DataFrame) -> DataFrame:
    type_labels = labels.where("clause_type IS NOT NULL").withColumnRenamed(
        "clause_type", "label"
    )
    return type_labels.groupBy("element_id", "label").agg(F.count("*").alias("weight"))


def _get_held_out_ids(labels: DataFrame) -> DataFrame:
    return (
        labels.where("holdout")
        .selectExpr("element_id", "holdout AS held_out")
        .distinct()
    )
