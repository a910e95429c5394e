"""Streaming jobs that update the search index and monitor incoming chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pactmill.operators.chunks import as_chunks
from pactmill.operators.embedding import HASHED_WORDS, Embedder, embed_text
from pactmill.operators.indexing import entries_for_changes, latest_changes, searchable
from pactmill.operators.stored_index import with_snapshot_number
from pactmill.operators.vector_search import merge_matches, match_contracts
from pactmill.sources import tables
from pactmill.sources.scratch import staged
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.batches import (
    deduplicate_stream,
    held_for_lookup,
    build_id_range_filter,
    start_foreach_batch,
)

FLAG_SIMILARITY_THRESHOLD = 0.7


def start_index_append(
    elements: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    embedder: Embedder = HASHED_WORDS,
    external_index: DataFrame | None = None,
) -> StreamingQuery:
    """Embed each clean clause once and append it to the index, leaving existing chunks unchanged.

    Skips clauses that were seen in an earlier batch, are already in the base index for the same
    model, or whose ``chunk_id`` is in ``external_index``.
    """
    table = tables.get_added_chunks_table(embedder.model_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held_for_lookup(batch_df, "chunk_id") as (new_chunks, id_range_filter):
            snapshot_number = warehouse.snapshot_number(tables.CLAUSE_INDEX)
            indexes = [] if external_index is None else [external_index]
            if warehouse.exists(tables.CLAUSE_INDEX):
                indexes.append(
                    searchable(warehouse.read(tables.CLAUSE_INDEX), embedder.model_id)
                )
            for index in indexes:
                new_chunks = new_chunks.join(
                    index.where(id_range_filter), "chunk_id", "left_anti"
                )
            embedded_chunks = embed_text(new_chunks, embedder=embedder)
            warehouse.append(
                table,
                with_snapshot_number(embedded_chunks, warehouse, snapshot_number),
                batch_id,
            )

    unique_chunks = deduplicate_stream(as_chunks(elements), "chunk_id")
    return start_foreach_batch(
        unique_chunks,
        process_batch,
        warehouse.stream_checkpoint(table.name),
        trigger_interval,
    )


def start_index_cdc_merge(
    changes: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    embedder: Embedder = HASHED_WORDS,
) -> StreamingQuery:
    """Merge each chunk's latest CDC change into the index, regardless of arrival order.

    The state store holds the latest change per chunk, so duplicate or superseded changes are
    neither embedded nor stored.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            existing_entries = warehouse.read(tables.CLAUSE_INDEX).where(
                build_id_range_filter(staged_df, "chunk_id")
            )
            entries = with_snapshot_number(
                entries_for_changes(staged_df, existing_entries, embedder), warehouse
            )
            warehouse.append(tables.CHANGED_CHUNKS, entries, batch_id)

    batch_time = F.unix_micros(F.current_timestamp())
    latest_df = latest_changes(changes.withColumn("arrival", batch_time))
    new_changes = latest_df.where(F.col("arrival") == batch_time).drop("arrival")
    return start_foreach_batch(
        new_changes,
        process_batch,
        warehouse.stream_checkpoint("index_changes"),
        trigger_interval,
        "update",
    )


def start_question_monitor(
    chunks: DataFrame,
    questions: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    min_similarity: float = FLAG_SIMILARITY_THRESHOLD,
) -> StreamingQuery:
    """Flag a contract as soon as one of its chunks matches a monitored question."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = match_contracts(batch_df, questions, min_similarity)
        warehouse.append(tables.QUESTION_FLAGS, matches, batch_id)

    vectors = chunks.select("chunk_id", "path", "page_id", "embedding")
    return start_foreach_batch(
        vectors,
        process_batch,
        warehouse.stream_checkpoint("question_watch"),
        trigger_interval,
    )


def read_question_flags(warehouse: Warehouse) -> DataFrame:
    """Return one flag per question and contract, merged across all batches."""
    return merge_matches(warehouse.read(tables.QUESTION_FLAGS))
