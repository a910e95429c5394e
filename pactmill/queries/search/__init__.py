"""Keyword search and exact or approximate vector search over clauses and contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactmill.operators import neighbours, text_search, vector_search
from pactmill.operators.chunks import LINE_KEY
from pactmill.operators.embedding import HASHED_WORDS, Embedder
from pactmill.operators.files import Decoder
from pactmill.operators.vector_search import SOURCE_COLUMNS
from pactmill.parallelism import run_concurrently
from pactmill.plans.documents import store_text_chunks
from pactmill.plans.index import rebuild_index, store_cell_index
from pactmill.plans.search import search_index
from pactmill.sources import tables
from pactmill.sources.inputs import read_checked_table, read_table, stream_table
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.index import start_index_append

MATCH_SIMILARITY = 0.6

# Elements extracted more than this long before the latest one are backfilled in a batch.
BACKLOG_AGE = "30 days"


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review question's nearest clauses as numbered sources with document and page."""
    return vector_search.nearest_chunks(
        _read_index(spark, data_dir), _read_questions(spark, data_dir)
    )


def search_built_index(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Build the index if it is missing, stream in newer clauses, and search it by question text."""
    questions = read_checked_table(spark, data_dir, "review_questions")
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(tables.CLAUSE_INDEX):
        elements = read_checked_table(spark, data_dir, "contract_elements")
        # Leave newer elements to the stream only on its first run; a restart won't replay them.
        if not warehouse.exists(tables.get_added_chunks_table(embedder.model_id)):
            backlog_end = elements.selectExpr(
                f"max(extracted_at) - INTERVAL {BACKLOG_AGE}"
            )
            elements = elements.where(F.col("extracted_at") < backlog_end.scalar())
        rebuild_index(elements, warehouse, embedder)
    element_stream = stream_table(spark, data_dir, "contract_elements")
    start_index_append(element_stream, warehouse, embedder=embedder).awaitTermination()
    outcomes = search_index(
        questions, warehouse, embedder, (*SOURCE_COLUMNS, "embedding")
    )
    return warehouse.replace(tables.SEARCH_OUTCOMES, outcomes).drop("error")


def filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's nearest clauses from contracts matching its type and law filters."""
    return vector_search.nearest_eligible_chunks(
        _read_index(spark, data_dir),
        _read_questions(spark, data_dir),
        read_table(spark, data_dir, "contract_register"),
    )


def contract_level_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's nearest distinct contracts, each with its best-matching clause."""
    return vector_search.nearest_contracts(
        _read_index(spark, data_dir), _read_questions(spark, data_dir)
    )


def question_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all clauses and contracts that match each question, not just the cited top results."""
    index = _read_index(spark, data_dir)
    questions = _read_questions(spark, data_dir)
    return vector_search.count_matches(index, questions, MATCH_SIMILARITY)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's top clauses by BM25, which matches names and needs no embeddings."""
    return text_search.rank_by_keywords(
        _read_index(spark, data_dir), _read_questions(spark, data_dir)
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the vector and keyword rankings into one source list per question."""
    return text_search.fuse_rankings(
        _read_index(spark, data_dir), _read_questions(spark, data_dir)
    )


def files_to_cited_sources(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Rank raw file lines against each question's text without a model; cite document and page."""
    files = read_checked_table(spark, data_dir, "contract_files")
    chunks = store_text_chunks(files, Warehouse(spark, target), decoder)
    return text_search.rank_by_word_counts(
        chunks, _read_questions(spark, data_dir), LINE_KEY
    )


def approximate_search(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run approximate nearest-neighbour search, probing only the cells nearest to each request."""
    index = read_checked_table(spark, data_dir, "clause_index")
    requests = read_checked_table(spark, data_dir, "search_requests")
    warehouse = Warehouse(spark, target)
    chunks, distinct_requests = run_concurrently(
        spark,
        lambda: neighbours.select_candidate_chunks(index),
        lambda: neighbours.deduplicate_requests(requests),
    )
    return neighbours.search_distinct_requests(
        store_cell_index(chunks, distinct_requests, warehouse), distinct_requests
    )


def search_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate search recall against exact results at three settings, for tuning."""
    return neighbours.measure_recall(
        _read_index(spark, data_dir), _read_questions(spark, data_dir)
    )


def similar_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar clause in another contract for each indexed clause."""
    return neighbours.find_precedents(_read_index(spark, data_dir))


def similar_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each indexed contract's three nearest neighbours by overall clause similarity."""
    return neighbours.find_similar_contracts(_read_index(spark, data_dir))


def _read_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clause_index")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_questions")
