"""Helper for counting how often Spark reads a DataFrame's rows."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_read_counter(rows_read: Accumulator, df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, incrementing ``rows_read`` each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)
