"""Aggregates over a large DataFrame, computed without an extra scan."""

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

# monotonically_increasing_id starts each partition's IDs at a multiple of this value.
_ROW_IDS_PER_PARTITION = 2**33


class ObservedTotals:
    """Computes aggregates as a side effect of an action that reads all of ``rows``.

    A Spark ``Observation`` double-counts a partition if its task is rerun, e.g. after executor
    loss, and is dropped if the plan turns out to produce no rows. Only in those cases is the
    DataFrame rescanned, so the totals are always exact.
    """

    def __init__(self, df: DataFrame, *aggregates: Column):
        self._frame = df
        self._totals = aggregates
        self._observation = Observation()
        row_id = F.col("_serial")
        start_ids = F.collect_list(F.when(row_id % _ROW_IDS_PER_PARTITION == 0, row_id))
        self.rows = (
            df.withColumn("_serial", F.monotonically_increasing_id())
            .observe(
                self._observation,
                F.struct(*aggregates).alias("totals"),
                start_ids.alias("starts"),
            )
            .drop("_serial")
        )

    def get(self) -> Row:
        """Return the totals. Call this after the action, since it blocks until one completes."""
        # A dropped observation yields an empty row, which PySpark cannot convert.
        if self._observation._jo.getRow().length():
            metrics = self._observation.get
            if len(metrics["starts"]) == len(set(metrics["starts"])):
                return metrics["totals"]
        return self._frame.agg(*self._totals).first()
