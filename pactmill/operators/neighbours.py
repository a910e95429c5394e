"""Approximate nearest neighbour (ANN) jobs: request log, precedents, similar contracts, recall."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.matrices import equality_matrix, to_numpy
from pactmill.functions.vectors import DIMENSION, norm, vector_sum
from pactmill.operators.cell_search import (
    CellIndex,
    build_cell_index,
    plan_probes,
    search_cells,
    probe_cells,
    estimate_probes_for_recall,
)
from pactmill.operators.vector_search import (
    DEFAULT_RESULTS,
    MAX_RESULTS,
    filter_valid_questions,
    cosine_scorer,
    nearest_chunks,
    result_count,
    filter_valid_vectors,
)
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import drop_copies, top_n_per_group
from pactmill.scale.ranking import Ranking, Scorer
from pactmill.sources.scratch import checkpoint

# Maximum fraction of chunks scanned at each effort level. One final level scans all chunks.
SCAN_FRACTIONS = (1 / 10, 1 / 3)

# Two independent hashes (96 bits in total), which sort much faster than the vector itself.
_VECTOR_KEY = ("vector_hash", "vector_check")


def select_candidate_chunks(index: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Select and checkpoint the chunks with valid vectors that a search could return.

    Identical vectors tie and the lowest ``chunk_id`` wins, so even an exact search returns only
    the first ``MAX_RESULTS`` duplicates. Dropping the rest keeps boilerplate from skewing a cell.
    """
    chunks = filter_valid_vectors(index, dimension)
    chunks = chunks.select("chunk_id", "document_name", "page_id", "embedding")
    return _limit_duplicate_vectors(chunks, "chunk_id", MAX_RESULTS)


def deduplicate_requests(requests: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Deduplicate logged requests with valid vectors by ``request_id`` and checkpoint them."""
    valid_requests = filter_valid_vectors(requests, dimension).select(
        "request_id", "embedding", result_count()
    )
    return checkpoint(_with_vector_key(drop_copies(valid_requests, "request_id")))


def estimate_nprobe(index: CellIndex, requests: DataFrame) -> int:
    """Estimate how many cells to probe per request to reach the target recall.

    ``requests`` is the output of ``deduplicate_requests``.
    """
    ranking = Ranking(cosine_scorer, MAX_RESULTS, ("request_id",), ("chunk_id",))
    return estimate_probes_for_recall(index, requests, ranking)


def search_requests(
    index: CellIndex, requests: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Run an ANN search for each distinct logged request that has a valid vector."""
    return search_distinct_requests(index, deduplicate_requests(requests, dimension))


def search_distinct_requests(index: CellIndex, requests: DataFrame) -> DataFrame:
    """Run an ANN search on the output of ``deduplicate_requests``, once per distinct vector."""
    payload = ("document_name", "page_id")
    max_k_requests = top_n_per_group(requests, _VECTOR_KEY, [F.desc("k")], 1, "copy")
    ranking = Ranking(cosine_scorer, MAX_RESULTS, _VECTOR_KEY, ("chunk_id",), payload)
    results = search_cells(index, max_k_requests.drop("request_id", "copy"), ranking)
    sources = skew_join(
        requests.drop("embedding"), results.drop("k"), _VECTOR_KEY
    ).where("rank <= k")
    return sources.selectExpr(
        "request_id", "rank AS source_no", "chunk_id", *payload, "cost AS distance"
    )


def find_precedents(index: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Find each valid chunk's approximate nearest neighbour in another contract.

    Indexing two duplicates of a vector from different contracts is enough: at least one of them
    always belongs to a contract other than the query's.
    """
    chunks = filter_valid_vectors(index, dimension).selectExpr(
        "path AS owner", "chunk_id", "embedding"
    )
    chunks = checkpoint(chunks)
    candidate = F.struct(
        "owner", F.col("chunk_id").alias("precedent_chunk_id"), "embedding"
    )
    by_vector = _with_vector_key(chunks).groupBy(*_VECTOR_KEY)
    candidate_pairs = by_vector.agg(
        F.min(candidate).alias("low"), F.max(candidate).alias("high")
    )
    precedents = candidate_pairs.selectExpr(
        "inline(if(low.owner = high.owner, array(low), array(low, high)))"
    )

    queries = chunks.selectExpr("*", "owner AS path", "1 AS k")
    ranking = Ranking(
        _other_owner_scorer,
        1,
        ("chunk_id", "path"),
        ("precedent_chunk_id",),
        ("owner",),
    )
    return search_cells(
        build_cell_index(checkpoint(precedents)), queries, ranking
    ).selectExpr(
        "chunk_id",
        "path",
        "precedent_chunk_id",
        "owner AS precedent_path",
        "cost AS distance",
    )


def find_similar_contracts(
    index: DataFrame, k: int = 3, dimension: int = DIMENSION
) -> DataFrame:
    """Find each contract's ``k`` approximate nearest neighbours by mean clause vector."""
    chunks = filter_valid_vectors(index, dimension).withColumn(
        "length", norm("embedding")
    )
    contract_vectors = chunks.groupBy(F.col("path").alias("owner")).agg(
        vector_sum("embedding", dimension, divisor="length").alias("embedding")
    )
    return find_nearest_other_owners(
        checkpoint(filter_valid_vectors(contract_vectors, dimension)), k
    ).selectExpr(
        "asker AS path",
        "rank AS neighbour_no",
        "owner AS other_path",
        "cost AS distance",
    )


def find_nearest_other_owners(vectors: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` approximate nearest other owners for each ``asker``.

    ``vectors`` should be materialised, with one ``owner`` per vector.
    """
    # Keep one extra duplicate so that k remain after the self-match is excluded.
    members = _limit_duplicate_vectors(vectors, "owner", k + 1)
    queries = vectors.selectExpr("*", "owner AS asker", f"{k} AS k")
    ranking = Ranking(_other_owner_scorer, k, ("asker",), ("owner",))
    return search_cells(build_cell_index(members), queries, ranking)


def measure_recall(
    index: DataFrame, questions: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Measure recall@5 of cell search against exact search, per question and effort level.

    Each level probes a question's cells, nearest first, while their cumulative size stays within
    its scan fraction. ``examined`` is the number of chunks in the probed cells.
    """
    valid_count = filter_valid_vectors(index, dimension).count()
    cell_index = build_cell_index(select_candidate_chunks(index, dimension))
    queries = filter_valid_questions(questions, dimension).select(
        "question_id", "embedding"
    )

    def within_scan_budget(sizes: np.ndarray, trials: pa.StructArray) -> np.ndarray:
        budget = np.maximum(
            to_numpy(trials.field("share"))[:, None] * valid_count, sizes[:, :1]
        )
        return sizes.cumsum(axis=1) <= budget

    trial_key = ("question_id", "effort")
    trials = queries.select(
        "*", F.posexplode(F.lit(list(SCAN_FRACTIONS))).alias("effort", "share")
    )
    trials = trials.withColumns(
        {"effort": F.col("effort") + 1, "k": F.lit(DEFAULT_RESULTS)}
    )
    trials = plan_probes(cell_index, trials, within_scan_budget)
    ranking = Ranking(cosine_scorer, DEFAULT_RESULTS, trial_key, ("chunk_id",))
    approximate = (
        probe_cells(cell_index, trials, ranking)
        .groupBy(*trial_key)
        .agg(_collect_ranked_ids("rank", "found"))
    )
    exact = nearest_chunks(index, questions, (), DEFAULT_RESULTS, dimension)
    exact = exact.groupBy("question_id").agg(_collect_ranked_ids("source_no", "exact"))

    full_effort = len(SCAN_FRACTIONS) + 1
    report = (
        trials.select(*trial_key, "itinerary.examined")
        .union(queries.selectExpr("question_id", str(full_effort), f"{valid_count}L"))
        .join(exact, "question_id", "left")
        .join(approximate, list(trial_key), "left")
        .selectExpr(
            *trial_key,
            "coalesce(exact, array()) AS exact_ids",
            f"coalesce(if(effort = {full_effort}, exact, found), array()) AS found_ids",
            "examined",
        )
    )
    recall = F.try_divide(
        F.size(F.array_intersect("exact_ids", "found_ids")), F.size("exact_ids")
    )
    return report.withColumn("recall", F.coalesce(recall, F.lit(1.0)))


def _with_vector_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(_VECTOR_KEY, (F.xxhash64("embedding"), F.hash("embedding"))))
    )


def _limit_duplicate_vectors(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per distinct vector and checkpoint the result."""
    top_rows = top_n_per_group(
        _with_vector_key(df), _VECTOR_KEY, [order_by], limit, "copy"
    )
    return checkpoint(top_rows.select(*df.columns))


def _collect_ranked_ids(rank_col: str, alias: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(rank_col, "chunk_id")))[
        "chunk_id"
    ].alias(alias)


def _other_owner_scorer(members: pa.RecordBatch) -> Scorer:
    compute_distances = cosine_scorer(members)

    def score(queries: pa.RecordBatch) -> np.ndarray:
        distances = compute_distances(queries)
        np.putmask(
            distances, equality_matrix(queries["owner"], members["owner"]), np.inf
        )
        return distances

    return score
