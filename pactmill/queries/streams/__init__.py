"""Streaming jobs that process all available data and then stop.

Rerunning a job with the same target resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators.embedding import HASHED_WORDS, Embedder
from pactmill.operators.files import Decoder
from pactmill.operators.indexing import compare_with_original, searchable
from pactmill.operators.stored_index import read_clause_entries
from pactmill.plans.index import import_index
from pactmill.sources import tables
from pactmill.sources.decoders import read_any_format
from pactmill.sources.inputs import read_checked_table, stream_table
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming import answer_log, dashboard, index, insights


def stream_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    list_types: bool = True,
) -> DataFrame:
    """Update silver and gold as elements arrive, including contracts that span micro-batches."""
    warehouse = Warehouse(spark, target)
    elements = stream_table(spark, data_dir, "contract_elements")
    insights.start_gold_refresh(elements, warehouse).awaitTermination()
    return insights.read_live_insights(warehouse, list_types)


def stream_quality_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count dropped rows and rule failures per extraction day as elements arrive."""
    warehouse = Warehouse(spark, target)
    elements = stream_table(spark, data_dir, "contract_elements")
    insights.start_quality_monitor(elements, warehouse).awaitTermination()
    return warehouse.read(tables.DAILY_QUALITY)


def stream_files_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Stream newly landed files through every layer and return the updated dashboard metrics."""
    warehouse = Warehouse(spark, target)
    files = stream_table(spark, data_dir, "contract_files")
    dashboard.start_dashboard_refresh(
        files, warehouse, decoder=decoder
    ).awaitTermination()
    return warehouse.read(tables.LIVE.figures)


def stream_files_to_lineage(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    decoder: Decoder | None = read_any_format,
) -> DataFrame:
    """Trace every counted clause to its document, page and contract as PDF and text files land."""
    warehouse = Warehouse(spark, target)
    files = stream_table(spark, data_dir, "contract_files")
    query = dashboard.start_dashboard_refresh(
        files, warehouse, None, decoder, tables.TRACED
    )
    query.awaitTermination()
    return warehouse.read(tables.TRACED.lineage)


def stream_index_append(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Embed each new cleaned clause once as it arrives, and return the chunks added so far."""
    warehouse = Warehouse(spark, target)
    elements = stream_table(spark, data_dir, "contract_elements")
    indexed = read_checked_table(spark, data_dir, "clause_index")
    index.start_index_append(
        elements, warehouse, None, embedder, indexed
    ).awaitTermination()
    return searchable(
        warehouse.read(tables.get_added_chunks_table(embedder.model_id)),
        embedder.model_id,
    )


def stream_index_changes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Apply an out-of-order CDC feed of inserts, updates and deletes to a copy of the index."""
    warehouse = Warehouse(spark, target)
    original = read_checked_table(spark, data_dir, "clause_index")
    import_index(original, warehouse, embedder)
    changes = stream_table(spark, data_dir, "chunk_changes")
    index.start_index_cdc_merge(
        changes, warehouse, embedder=embedder
    ).awaitTermination()
    return compare_with_original(read_clause_entries(warehouse), original)


def stream_standing_questions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Flag contracts for each review question as closely matching clauses are indexed."""
    warehouse = Warehouse(spark, target)
    chunks = stream_table(spark, data_dir, "clause_index")
    questions = read_checked_table(spark, data_dir, "review_questions")
    index.start_question_monitor(chunks, questions, warehouse).awaitTermination()
    return index.read_question_flags(warehouse)


def stream_answer_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join requests to replies sent within five minutes, regardless of arrival order."""
    warehouse = Warehouse(spark, target)
    requests = stream_table(spark, data_dir, "search_requests")
    replies = stream_table(spark, data_dir, "model_replies")
    answer_log.start_answer_log(requests, replies, warehouse).awaitTermination()
    return warehouse.read(tables.ANSWER_LOG)
