"""Phrase-based clause classification, and reports on clause types and texts."""

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.functions.columns import evaluate_once, sum_or_zero
from pactmill.functions.matrices import to_numpy
from pactmill.functions.scores import is_confident
from pactmill.functions.text import ascii_lower, has_content, collapse_whitespace
from pactmill.functions.vectors import (
    DISTANCE_DECIMALS,
    dot,
    is_valid_vector,
    norm,
    vector_sum,
)
from pactmill.scale.blocks import collect_if_small, score_all
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import drop_copies, top_n_per_group
from pactmill.sources.scratch import checkpoint, stage

OTHER_TYPE = "other"


def match_rules(
    df: DataFrame, rules: DataFrame, text: str = "content_text"
) -> DataFrame:
    """Add the ``rule_id`` and ``clause_type`` of the first rule whose phrase is in the text.

    Phrases are plain substrings and ASCII case is ignored; without a match both are null. A small
    rule table is inlined as a single expression, so rows are classified without a shuffle.
    """
    rules = rules.select(
        "rule_id", "clause_type", ascii_lower("phrase").alias("phrase")
    )
    local_rules = collect_if_small(rules, settings.INLINE_RULES.value_for(rules))
    if local_rules is None:
        return _match_many_rules(df, rules, text)

    local_rules = local_rules.sort_by("rule_id").to_pydict()
    lower_text = F.col("_lowered")
    first_match = F.when(F.lit(False), 0)
    for position, phrase in enumerate(local_rules["phrase"]):
        first_match = first_match.when(F.contains(lower_text, F.lit(phrase)), position)
    matched = df.withColumn("_lowered", ascii_lower(text)).withColumn(
        "_rule", evaluate_once(first_match)
    )
    return matched.select(
        *df.columns,
        F.get(F.lit(local_rules["rule_id"]).cast("array<bigint>"), "_rule").alias(
            "rule_id"
        ),
        F.get(F.lit(local_rules["clause_type"]).cast("array<string>"), "_rule").alias(
            "clause_type"
        ),
    )


def classify_elements(elements: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign a clause type to each distinct element, defaulting to ``other`` if no rule matches."""
    classified = match_rules(elements, rules).fillna(OTHER_TYPE, "clause_type")
    return drop_copies(
        classified.select("element_id", "path", "clause_type", "rule_id"), "element_id"
    )


def compute_clause_coverage(elements: DataFrame, rules: DataFrame) -> DataFrame:
    """Count high-confidence clauses per contract for every type in the rules, including zeros."""
    confident_elements = elements.where(is_confident())
    clause_counts = (
        match_rules(confident_elements, rules)
        .where("clause_type IS NOT NULL")
        .groupBy("path", "clause_type")
        .agg(
            F.count_distinct("element_id").alias("clauses"),
            F.min("page_id").alias("first_page"),
        )
    )
    path_type_pairs = _cross_join_clause_types(
        confident_elements.select("path").distinct(), rules
    )
    return path_type_pairs.join(clause_counts, ["path", "clause_type"], "left").fillna(
        0, "clauses"
    )


def score_rules(elements: DataFrame, rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the rules' precision and recall per clause type, counting every label once."""
    label_counts = (
        labels.where("clause_type IS NOT NULL")
        .groupBy("element_id", F.col("clause_type").alias("verdict"))
        .count()
    )
    labelled = skew_join(
        elements.select("element_id", "content_text"), label_counts, ["element_id"]
    )
    confusion_matrix = (
        match_rules(labelled.distinct(), rules)
        .groupBy(
            "verdict", F.coalesce("clause_type", F.lit(OTHER_TYPE)).alias("prediction")
        )
        .agg(F.sum("count").alias("labels"))
    )
    unpivoted = confusion_matrix.selectExpr(
        """stack(2, verdict, labels, 0L, if(verdict = prediction, labels, 0L),
                    prediction, 0L, labels, 0L) AS (clause_type, labelled, predicted, agreed)"""
    )
    counts = [
        sum_or_zero(name).alias(name) for name in ("labelled", "predicted", "agreed")
    ]
    return (
        unpivoted.groupBy("clause_type")
        .agg(*counts)
        .withColumns(
            {
                "precision": F.try_divide("agreed", "predicted"),
                "recall": F.try_divide("agreed", "labelled"),
            }
        )
    )


def find_most_common_texts(elements: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` clause texts shared by the most contracts, ignoring case and spacing.

    A hash's row count is an upper bound on the contract count of its texts. Hashes are therefore
    counted first, and only texts frequent enough to qualify are shuffled and counted exactly.
    Texts whose hashes collide are still counted separately.
    """
    clauses = elements.where(
        is_confident() & (F.col("element_type") == "text") & has_content("content_text")
    )
    normalised = (
        clauses.withColumn("spaced", F.trim(collapse_whitespace(F.col("content_text"))))
        .select("element_id", "path", ascii_lower("spaced").alias("wording"))
        .withColumn("hash", F.xxhash64("wording"))
    )
    repeated_hashes = stage(
        normalised.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1")
    )
    broadcast_limit = settings.BROADCAST_ROWS.value_for(elements)
    top_hashes = repeated_hashes.orderBy(F.desc("rows"), "hash").limit(broadcast_limit)
    top_texts = stage(
        _rank_clause_texts(normalised.join(F.broadcast(top_hashes), "hash"), top_n)
    )

    # The result is final unless a hash outside the broadcast has enough rows to tie for last place.
    cutoff_row = top_texts.where(F.col("position") == top_n).first()
    candidates = (
        repeated_hashes.where(F.col("rows") >= cutoff_row.contracts)
        if cutoff_row
        else repeated_hashes
    )
    if candidates.count() <= broadcast_limit:
        return top_texts
    return _rank_clause_texts(
        skew_join(normalised, stage(candidates), ["hash"], row_count="rows"), top_n
    )


def find_unusual_clauses(
    index: DataFrame, rules: DataFrame, per_type: int = 20
) -> DataFrame:
    """Return the chunks with the largest cosine distance from their clause type's centroid."""
    classified = checkpoint(
        match_rules(index.where(is_valid_vector("embedding")), rules, "chunk_text")
        .where("clause_type IS NOT NULL")
        .select("clause_type", "chunk_id", "path", "page_id", "embedding")
        .withColumn("length", norm("embedding"))
    )
    centroids = (
        classified.groupBy("clause_type")
        .agg(vector_sum("embedding", divisor="length").alias("centre"))
        .withColumn("centre_length", evaluate_once(norm("centre")))
        .where("centre_length > 0")
    )
    cosine = dot("embedding", "centre") / F.col("length") / F.col("centre_length")
    distances = skew_join(classified, stage(centroids), ["clause_type"]).select(
        "clause_type",
        "chunk_id",
        "path",
        "page_id",
        F.round(1 - cosine, DISTANCE_DECIMALS).alias("distance"),
    )
    outliers = top_n_per_group(
        distances,
        ["clause_type"],
        [F.desc("distance"), "chunk_id"],
        per_type,
        "position",
    )
    return outliers.select(
        "clause_type", "position", "chunk_id", "path", "page_id", "distance"
    )


def _rank_clause_texts(clauses: DataFrame, top_n: int) -> DataFrame:
    """Count contracts and occurrences per text, and rank the ``top_n`` most widely shared."""
    text_counts = (
        drop_copies(clauses, "element_id")
        .groupBy("wording")
        .agg(
            F.count_distinct("path").alias("contracts"),
            F.count("*").alias("occurrences"),
        )
    )
    order = [F.desc("contracts"), F.desc("occurrences"), "wording"]
    top_texts = text_counts.where("contracts > 1").orderBy(*order).limit(top_n)
    return top_texts.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )


def _match_many_rules(df: DataFrame, rules: DataFrame, text: str) -> DataFrame:
    """Match each distinct text against blocks of rules and keep the lowest matching ``rule_id``."""
    hashed = df.withColumn("_digest", F.sha2(text, 256))
    texts = hashed.where(F.isnotnull(text)).select(
        "_digest", ascii_lower(text).alias("text")
    )
    schema = "_digest string, rule_id bigint, clause_type string"
    best_matches = (
        score_all(texts.distinct(), rules, _first_matches, schema)
        .groupBy("_digest")
        .agg(
            F.min("rule_id").alias("rule_id"),
            F.min_by("clause_type", "rule_id").alias("clause_type"),
        )
    )
    return skew_join(hashed, best_matches, ["_digest"], "left").drop("_digest")


def _first_matches(
    batches: Iterable[pa.RecordBatch], rules: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each text's first matching rule, using one Aho-Corasick pass for all phrases."""
    (rules,) = rules.sort_by([("rule_id", "descending")]).combine_chunks().to_batches()
    # After the descending sort, later rules have higher priority. An empty phrase matches any text.
    priorities = {
        phrase: position for position, phrase in enumerate(rules["phrase"].to_pylist())
    }
    default_priority = priorities.pop("", -1)
    automaton = ahocorasick.Automaton()
    for phrase, priority in priorities.items():
        automaton.add_word(phrase, priority)
    automaton.make_automaton()

    def find_best_rule(text: str) -> int:
        matches = automaton.iter(text) if priorities else ()
        return max([default_priority, *(priority for _, priority in matches)])

    for batch in batches:
        rule_indices = np.fromiter(map(find_best_rule, to_numpy(batch["text"])), int)
        matched_rules = rules.select(["rule_id", "clause_type"]).take(
            rule_indices[rule_indices >= 0]
        )
        yield matched_rules.add_column(
            0, "_digest", batch["_digest"].filter(rule_indices >= 0)
        )


def _cross_join_clause_types(paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Cross join the paths with the distinct clause types."""
    types = rules.select("clause_type").distinct()
    limit = settings.INLINE_RULES.value_for(rules)
    local_types = collect_if_small(types, limit)
    if local_types is not None:
        names = F.lit(local_types["clause_type"].to_pylist()).cast("array<string>")
        return paths.withColumn("clause_type", F.explode(names))
    num_buckets = types.count() // limit + 1
    replicated_paths = paths.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    bucketed_types = types.withColumn(
        "page", F.pmod(F.hash("clause_type"), num_buckets)
    )
    return skew_join(replicated_paths, bucketed_types, ["page"]).drop("page")
