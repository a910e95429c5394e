"""Stream-stream join of search requests and model replies."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pactmill.operators.audits import (
    join_replies_to_requests,
    summarise_replies,
    summarise_requests,
)
from pactmill.sources import tables
from pactmill.sources.scratch import staged
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.batches import deduplicate_stream, start_foreach_batch


def start_answer_log(
    requests: DataFrame,
    replies: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each on-time reply to its request and append the result to the answer log.

    Either side may arrive first or arbitrarily late, so the state store retains a summary of
    every row.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            warehouse.append(tables.ANSWER_LOG, staged_df, batch_id)

    joined_df = join_replies_to_requests(
        deduplicate_stream(summarise_replies(replies), "reply_id"),
        deduplicate_stream(summarise_requests(requests), "request_id"),
    )
    return start_foreach_batch(
        joined_df,
        process_batch,
        warehouse.stream_checkpoint("answer_log"),
        trigger_interval,
    )
