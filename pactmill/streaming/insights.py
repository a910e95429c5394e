"""Build silver and gold tables and daily quality metrics from a stream of extracted elements."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pactmill.operators.cleaning import clean_elements
from pactmill.operators.extraction_quality import quality_by_day
from pactmill.operators.insights import (
    merge_partial_aggregates,
    roll_up,
    aggregate_elements,
)
from pactmill.sources import tables
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.batches import start_foreach_batch


def start_gold_refresh(
    elements: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append cleaned elements to silver and their partial aggregates to gold.

    Each batch writes only a few aggregates per contract, regardless of its size or history.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_df = warehouse.append(tables.LIVE_ELEMENTS, batch_df, batch_id)
        warehouse.append(tables.LIVE_TALLIES, aggregate_elements(silver_df), batch_id)

    checkpoint_location = warehouse.stream_checkpoint("gold_refresh")
    return start_foreach_batch(
        clean_elements(elements), process_batch, checkpoint_location, trigger_interval
    )


def read_live_insights(warehouse: Warehouse, list_types: bool = True) -> DataFrame:
    """Return the gold insights as of the latest batch. See ``roll_up`` for ``list_types``."""
    return roll_up(
        merge_partial_aggregates(warehouse.read(tables.LIVE_TALLIES)), list_types
    )


def start_quality_monitor(
    elements: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain quality counts by extraction date. The state holds one row per calendar day."""

    def process_batch(daily_counts: DataFrame, batch_id: int) -> None:
        warehouse.replace(tables.DAILY_QUALITY, daily_counts)

    checkpoint_location = warehouse.stream_checkpoint("quality_monitor")
    return start_foreach_batch(
        quality_by_day(elements),
        process_batch,
        checkpoint_location,
        trigger_interval,
        "complete",
    )
