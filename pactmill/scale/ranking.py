"""Top-k ranking of rows per question, using any cost function that NumPy can compute per block."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pactmill.functions.matrices import to_numpy
from pactmill.functions.vectors import DISTANCE_DECIMALS
from pactmill.scale.blocks import score_all, score_by_cell
from pactmill.scale.ordering import top_n_per_group

# Maps a block of questions to a (questions x rows) cost matrix. Lower is better, and infinity
# excludes a pair. Costs are compared after rounding, so that identical rows tie exactly.
Scorer = Callable[[pa.RecordBatch], np.ndarray]

# Questions per cost matrix. With Spark's batches of 10,000 rows, a matrix takes 20 MB.
QUESTION_BLOCK = 256

# Minimum number of columns that a cost matrix is min-pooled to before top-k selection.
_MIN_POOL_WIDTH = 64


@dataclass(frozen=True)
class Ranking:
    """Configuration for ranking rows against questions.

    ``scorer_for`` builds a scorer for a batch of rows. Each question has the ``question_key``
    columns and a column ``k`` between 1 and ``max_k``. ``row_key`` identifies a row and breaks
    ties; ``payload`` lists additional columns to return.
    """

    scorer_for: Callable[[pa.RecordBatch], Scorer]
    max_k: int
    question_key: tuple[str, ...]
    row_key: tuple[str, ...]
    payload: tuple[str, ...] = ()


def rank_all(df: DataFrame, questions: DataFrame, ranking: Ranking) -> DataFrame:
    """Score all rows and return the top ``k`` for each question.

    The result has the question key, ``k``, a 1-based ``rank``, ``cost``, row key and payload.
    """
    kernel = partial(_shortlist, ranking)
    return _rank_shortlist(
        score_all(df, questions, kernel, _shortlist_schema(df, questions, ranking)),
        ranking,
    )


def rank_by_cell(df: DataFrame, questions: DataFrame, ranking: Ranking) -> DataFrame:
    """Like ``rank_all``, but ``questions`` has one row per question and ``cell`` to search."""
    kernel = partial(_shortlist, ranking)
    candidates = score_by_cell(
        df, questions, kernel, _shortlist_schema(df, questions, ranking)
    )
    return _rank_shortlist(candidates, ranking)


def shortlist_all(df: DataFrame, questions: DataFrame, ranking: Ranking) -> DataFrame:
    """Return each batch's top ``k`` rows per question, unranked, for the caller to combine."""

    def kernel(
        batches: Iterable[pa.RecordBatch], question_table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _shortlist(ranking, [batch], question_table)

    return score_all(df, questions, kernel, _shortlist_schema(df, questions, ranking))


def _shortlist_schema(df: DataFrame, questions: DataFrame, ranking: Ranking) -> str:
    question_types = dict(questions.dtypes)
    row_types = dict(df.dtypes)
    columns = [
        f"`{name}` {question_types[name]}" for name in (*ranking.question_key, "k")
    ]
    columns += [
        f"`{name}` {row_types[name]}" for name in (*ranking.row_key, *ranking.payload)
    ]
    return ", ".join([*columns, "cost double"])


def _rank_shortlist(candidates: DataFrame, ranking: Ranking) -> DataFrame:
    order_by = ["cost", *ranking.row_key]
    ranked = top_n_per_group(
        candidates, ranking.question_key, order_by, ranking.max_k, "rank"
    )
    return ranked.where("rank <= k")


def _shortlist(
    ranking: Ranking, batches: Iterable[pa.RecordBatch], questions: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each batch that are in a question's running top ``k`` for this task."""
    blocks = questions.combine_chunks().to_batches(QUESTION_BLOCK)
    best_costs_by_block = [
        np.full((block.num_rows, ranking.max_k), np.inf) for block in blocks
    ]
    question_cols = [*ranking.question_key, "k"]
    row_cols = [*ranking.row_key, *ranking.payload]
    for batch in batches:
        batch = batch.sort_by([(name, "ascending") for name in ranking.row_key])
        scorer = ranking.scorer_for(batch)
        for block, best_costs in zip(blocks, best_costs_by_block):
            question_idx, row_idx, costs = _select_top_k_candidates(
                scorer(block), to_numpy(block["k"]), best_costs
            )
            columns = block.select(question_cols).take(question_idx).columns
            columns += batch.select(row_cols).take(row_idx).columns
            yield pa.record_batch(
                [*columns, costs], [*question_cols, *row_cols, "cost"]
            )


def _select_top_k_candidates(
    costs: np.ndarray, k: np.ndarray, best_costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the question index, row index and rounded cost of up to ``k`` entries per question.

    Ties are broken by the lowest row index. ``best_costs`` holds the lowest costs seen so far for
    each question and is updated in place.
    """
    max_k = best_costs.shape[1]
    merged_costs = np.concatenate(
        [best_costs, *_min_pool_columns(costs, max(_MIN_POOL_WIDTH, 2 * max_k))], axis=1
    )
    best_costs[:] = np.sort(merged_costs, axis=1)[:, :max_k]
    # Add a tolerance, since a cost just above the k-th lowest may round to the same value.
    threshold = best_costs[np.arange(len(k)), k - 1] + 2 * 10.0**-DISTANCE_DECIMALS
    is_candidate = costs <= np.minimum(threshold, np.finfo(np.float64).max)[:, None]

    question_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), costs.shape[1])
    rounded_costs = np.round(costs[question_idx, row_idx], DISTANCE_DECIMALS) + 0.0
    rank = np.arange(len(question_idx)) - np.searchsorted(question_idx, question_idx)
    top_k_idx = np.lexsort((rounded_costs, question_idx))[rank < k[question_idx]]
    return question_idx[top_k_idx], row_idx[top_k_idx], rounded_costs[top_k_idx]


def _min_pool_columns(costs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minima of ``width`` disjoint column groups, and the remaining columns.

    Each value is the actual cost of a distinct row, so their k-th lowest is an upper bound on the
    k-th lowest cost in the full matrix.
    """
    pool_size = costs.shape[1] // width
    stacked = costs[:, : pool_size * width].reshape(len(costs), pool_size, width)
    return stacked.min(axis=1, initial=np.inf), costs[:, pool_size * width :]
