"""Size thresholds that select between execution strategies.

Each is read from the Spark session, so it can be tuned with ``--conf``. Only the last two affect
results. Above any other threshold, the same work is done with less memory per task.
"""

from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame


class Setting(NamedTuple):
    """An integer session setting and its default value."""

    key: str
    default: int

    def value_for(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))

    def value_in_task(self) -> int:
        """Return the value from the task's local properties, or the default outside a task."""
        context = TaskContext.get()
        return int((context and context.getLocalProperty(self.key)) or self.default)


# Maximum number of questions, centroids or text hashes to broadcast.
BROADCAST_ROWS = Setting("spark.pactmill.broadcastRows", 4_096)

# Maximum on-disk size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.pactmill.broadcastBytes", 4 << 20)

# Maximum number of phrase rules compiled into one SQL expression.
INLINE_RULES = Setting("spark.pactmill.inlineRules", 256)

# Join keys with at most this many rows are never salted.
HOT_KEY_ROWS = Setting("spark.pactmill.hotKeyRows", 5_000)

# Rows per side that one task holds when scoring chunks against questions.
TILE_ROWS = Setting("spark.pactmill.tileRows", 16_384)

# Rows per table that one task sorts when comparing and merging the index with the clauses.
SORT_ROWS = Setting("spark.pactmill.sortRows", 150_000)

# Maximum edge count at which a contracted graph is solved in a single task.
FINISHING_LINKS = Setting("spark.pactmill.finishingLinks", 500_000)

# Labels that a classifier scores in one pass. Each takes 128 KiB per task and fold.
LABELS_PER_BLOCK = Setting("spark.pactmill.labelsPerBlock", 128)

# Maximum model calls per task, which also limits the calls repeated by a task retry.
CALLS_PER_TASK = Setting("spark.pactmill.callsPerTask", 256)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# Maximum cells in an approximate search. Their centroids are broadcast: 32 MiB at 64 dimensions.
SEARCH_CELLS = Setting("spark.pactmill.searchCells", 65_536)

# A PDF with a stream that decompresses beyond this size is quarantined to avoid crashing its task.
PDF_STREAM_BYTES = Setting("spark.pactmill.pdfStreamBytes", 256 << 20)
