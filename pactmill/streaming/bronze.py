"""Streaming ingestion of raw files into the bronze table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pactmill.sources import tables
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.batches import start_foreach_batch


def start_bronze_ingest(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each streamed file to bronze exactly once, regardless of name, age or content.

    ``files`` comes from ``stream_landing_folder`` or ``stream_table``. ``every`` is the trigger
    interval.
    """
    raw_files = files.select("path", "modification_time", "length", "content")
    process_batch = partial(warehouse.append, tables.BRONZE_FILES)
    return start_foreach_batch(
        raw_files, process_batch, warehouse.stream_checkpoint("bronze_ingest"), every
    )
