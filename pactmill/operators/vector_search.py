"""Exact cosine-distance search for a table of questions in a single scan of the index.

Chunks and questions without a valid embedding are excluded, so a missing distance is never treated
as a perfect match. If both sides have a ``model_id``, only rows from the same model are compared.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import (
    equality_matrix,
    lookup_indices,
    find_run_starts,
    to_numpy,
    to_unit_matrix,
)
from pactmill.functions.scores import distance_to_similarity
from pactmill.functions.text import is_non_empty
from pactmill.functions.vectors import DIMENSION, DISTANCE_DECIMALS, is_valid_vector
from pactmill.operators.explorer import (
    FACETS,
    MISSING_PLACEHOLDER,
    UNKNOWN_TYPE,
    chosen,
    list_contracts,
)
from pactmill.scale.blocks import score_all
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import top_n_per_group
from pactmill.scale.ranking import (
    QUESTION_BLOCK,
    Ranking,
    Scorer,
    rank_all,
    shortlist_all,
)

# Default and maximum number of sources returned per question.
DEFAULT_RESULTS = 5
MAX_RESULTS = 10

# Chunk columns returned with each source.
SOURCE_COLUMNS = (
    "chunk_text",
    "document_name",
    "page_id",
    "element_type",
    "confidence_score",
)


def result_count() -> Column:
    """Return ``k``, the sources per question: ``num_results`` clamped to 1-10, or 5 if null."""
    requested_sql = f"coalesce(num_results, {DEFAULT_RESULTS})"
    return F.expr(f"greatest(1, least({requested_sql}, {MAX_RESULTS})) AS k")


def filter_valid_vectors(df: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the rows with a valid ``embedding``."""
    return df.where(is_valid_vector("embedding", dimension))


def filter_valid_questions(
    questions: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Return the questions with non-empty text and a valid embedding."""
    return filter_valid_vectors(questions.where(is_non_empty("query_text")), dimension)


def cosine_scorer(chunks: pa.RecordBatch) -> Scorer:
    """Build a scorer whose cost is the cosine distance between the two ``embedding`` columns."""
    chunk_vectors = to_unit_matrix(chunks["embedding"]).T

    def score(questions: pa.RecordBatch) -> np.ndarray:
        cosines = to_unit_matrix(questions["embedding"]) @ chunk_vectors
        if "model_id" in questions.column_names and "model_id" in chunks.column_names:
            np.putmask(
                cosines,
                ~equality_matrix(questions["model_id"], chunks["model_id"]),
                -np.inf,
            )
        return np.subtract(1, cosines, out=cosines)

    return score


def nearest_chunks(
    index: DataFrame,
    questions: DataFrame,
    payload: tuple[str, ...] = SOURCE_COLUMNS,
    k: int | None = None,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each question's nearest chunks as ranked sources, with distance and similarity.

    ``k`` overrides each question's ``num_results``.
    """
    k_col = result_count() if k is None else F.lit(k).alias("k")
    ranked = rank_all(
        _prepare_chunks(index, dimension, *payload),
        _prepare_questions(questions, dimension, k_col),
        Ranking(
            cosine_scorer, k or MAX_RESULTS, ("question_id",), ("chunk_id",), payload
        ),
    )
    sources = ranked.selectExpr(
        "question_id", "rank AS source_no", "chunk_id", *payload, "cost AS distance"
    )
    return sources.withColumn("similarity", distance_to_similarity(F.col("distance")))


def nearest_eligible_chunks(
    index: DataFrame,
    questions: DataFrame,
    register: DataFrame,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return the nearest chunks that match each question's contract type and governing law.

    Filters are applied before ranking, so a selective question still gets its full top k.
    """
    payload = ("path", "page_id")
    chunks = _prepare_chunks(index, dimension, *payload)
    facets = list_contracts(register).select("path", *FACETS)
    faceted_chunks = skew_join(chunks, facets, ["path"], "left", profile=index).fillna(
        {"contract_type": UNKNOWN_TYPE, "governing_law": MISSING_PLACEHOLDER}
    )
    valid_questions = _prepare_questions(
        questions, dimension, result_count(), *map(chosen, FACETS)
    )
    ranking = Ranking(
        _facet_scorer, MAX_RESULTS, ("question_id",), ("chunk_id",), payload
    )
    return rank_all(faceted_chunks, valid_questions, ranking).selectExpr(
        "question_id", "rank AS source_no", "chunk_id", *payload, "cost AS distance"
    )


def nearest_contracts(
    index: DataFrame, questions: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Rank distinct contracts by their nearest chunk, so one long document cannot dominate.

    A contract in the global top k is also in the top k of the batch containing its nearest
    chunk, so each batch only needs to emit its local top k as candidates.
    """
    payload = ("path", "page_id", "chunk_text")
    candidates = shortlist_all(
        _prepare_chunks(index, dimension, *payload),
        _prepare_questions(questions, dimension, result_count()),
        Ranking(
            _best_per_path_scorer, MAX_RESULTS, ("question_id",), ("chunk_id",), payload
        ),
    )
    order_by = ["cost", "chunk_id"]
    best_chunks = top_n_per_group(
        candidates, ["question_id", "path"], order_by, 1, "rank"
    )
    ranked = top_n_per_group(
        best_chunks, ["question_id"], order_by, MAX_RESULTS, "contract_no"
    )
    return ranked.where("contract_no <= k").selectExpr(
        "question_id",
        "contract_no",
        "path",
        "chunk_id",
        "page_id",
        "chunk_text",
        "cost AS distance",
    )


def match_contracts(
    index: DataFrame,
    questions: DataFrame,
    min_similarity: float,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Count chunks meeting ``min_similarity`` per question and contract, and keep the best one."""
    matches = _scan_for_matches(index, questions, min_similarity, dimension)
    return merge_matches(matches.where("matching_chunks > 0"))


def merge_matches(matches: DataFrame) -> DataFrame:
    """Merge partial ``match_contracts`` results computed over disjoint sets of chunks."""
    best = F.min(
        F.struct(-F.col("similarity"), "chunk_id", "page_id", "similarity")
    ).alias("best")
    return (
        matches.groupBy("question_id", "path")
        .agg(F.sum("matching_chunks").alias("matching_chunks"), best)
        .select(
            "question_id",
            "path",
            "matching_chunks",
            "best.chunk_id",
            "best.page_id",
            "best.similarity",
        )
    )


def count_matches(
    index: DataFrame,
    questions: DataFrame,
    min_similarity: float,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Return each question's matching chunk and contract counts and its highest similarity."""
    matches = _scan_for_matches(index, questions, min_similarity, dimension)
    totals = matches.groupBy("question_id").agg(
        F.sum("matching_chunks").alias("matching_chunks"),
        F.expr(
            "count(DISTINCT if(matching_chunks > 0, path, NULL)) AS matching_contracts"
        ),
        F.greatest(F.lit(0.0), F.max("similarity")).alias("best_similarity"),
    )
    question_ids = filter_valid_questions(questions, dimension).select("question_id")
    question_totals = question_ids.join(totals, "question_id", "left")
    return question_totals.fillna(0, ["matching_chunks", "matching_contracts"])


def _prepare_chunks(index: DataFrame, dimension: int, *columns: str) -> DataFrame:
    required_columns = dict.fromkeys(["chunk_id", *columns, *_vector_columns(index)])
    return filter_valid_vectors(index, dimension).select(*required_columns)


def _prepare_questions(
    questions: DataFrame, dimension: int, *columns: Column
) -> DataFrame:
    valid_questions = filter_valid_questions(questions, dimension)
    return valid_questions.select("question_id", *columns, *_vector_columns(questions))


def _vector_columns(df: DataFrame) -> list[str]:
    return [name for name in ("embedding", "model_id") if name in df.columns]


def _facet_scorer(chunks: pa.RecordBatch) -> Scorer:
    compute_distances = cosine_scorer(chunks)

    def score(questions: pa.RecordBatch) -> np.ndarray:
        distances = compute_distances(questions)
        for facet in FACETS:
            is_set = to_numpy(questions[facet].is_valid())[:, None]
            np.putmask(
                distances,
                is_set & ~equality_matrix(questions[facet], chunks[facet]),
                np.inf,
            )
        return distances

    return score


def _best_per_path_scorer(chunks: pa.RecordBatch) -> Scorer:
    """Build a scorer that masks all but each path's nearest chunk, breaking ties by row order."""
    compute_distances = cosine_scorer(chunks)
    path_ids = lookup_indices(chunks["path"], chunks["path"])
    path_order = np.argsort(path_ids, kind="stable")
    starts = find_run_starts(path_ids[path_order])

    def score(questions: pa.RecordBatch) -> np.ndarray:
        distances = compute_distances(questions)
        # Pack (rounded distance, row index) into one integer sort key. Valid distances are below 3.
        capped = np.minimum(distances[:, path_order], 3)
        scaled = np.rint(capped * 10**DISTANCE_DECIMALS).astype(np.int64)
        best_idx = np.minimum.reduceat(
            scaled * len(path_ids) + path_order, starts, axis=1
        ) % len(path_ids)
        costs = np.full_like(distances, np.inf)
        np.put_along_axis(
            costs, best_idx, np.take_along_axis(distances, best_idx, 1), 1
        )
        return costs

    return score


def _scan_for_matches(
    index: DataFrame, questions: DataFrame, min_similarity: float, dimension: int
) -> DataFrame:
    return score_all(
        _prepare_chunks(index, dimension, "path", "page_id"),
        _prepare_questions(questions, dimension),
        partial(_matches_per_path, min_similarity),
        """path string, chunk_id bigint, page_id int, question_id bigint, similarity double,
           matching_chunks bigint""",
    )


def _matches_per_path(
    min_similarity: float, batches: Iterable[pa.RecordBatch], questions: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield one row per question and matching path for each batch.

    A question's most similar chunk is always emitted, with a count of 0 if below the threshold.
    """
    question_blocks = questions.combine_chunks().to_batches(QUESTION_BLOCK)
    for batch in batches:
        batch = batch.sort_by("chunk_id")
        compute_distances = cosine_scorer(batch)
        path_ids = lookup_indices(batch["path"], batch["path"])
        for block in question_blocks:
            cosines = np.round(1 - compute_distances(block), DISTANCE_DECIMALS)
            output_mask = cosines >= min_similarity
            nearest_idx = np.arange(block.num_rows), cosines.argmax(axis=1)
            output_mask[nearest_idx] = np.isfinite(cosines[nearest_idx])
            question_idx, chunk_idx = np.divmod(
                np.flatnonzero(output_mask), batch.num_rows
            )
            similarity = cosines[question_idx, chunk_idx]
            group_ids = question_idx * batch.num_rows + path_ids[chunk_idx]

            order = np.lexsort((-similarity, group_ids))
            starts = find_run_starts(group_ids[order])
            best_idx = order[starts]
            counts = np.add.reduceat(
                similarity[order] >= min_similarity, starts, dtype=np.int64
            )
            yield (
                batch.select(["path", "chunk_id", "page_id"])
                .take(chunk_idx[best_idx])
                .append_column(
                    "question_id", block["question_id"].take(question_idx[best_idx])
                )
                .append_column("similarity", pa.array(similarity[best_idx]))
                .append_column("matching_chunks", pa.array(counts))
            )
