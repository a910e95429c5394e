"""Block-wise scoring of a large table against a table of probes, such as questions or rules.

A kernel scores each block of rows against each block of probes within a task and emits only the
relevant results, so the full cross product is never shuffled or materialised.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pactmill import settings
from pactmill.sources.scratch import checkpoint

# Takes non-empty batches of rows and a non-empty table of probes.
Kernel = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]

_MAX_BROADCAST_BYTES = 64 * 1024**2
_BATCH_ROWS = 8_192
_SMALLEST_TILE_SIDE = 2_048
_TILES_PER_PARTITION = 4


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows`` or 64 MiB."""
    head = df.limit(max_rows + 1).toArrow()
    return (
        head
        if head.num_rows <= max_rows and head.nbytes <= _MAX_BROADCAST_BYTES
        else None
    )


def collect_sample(df: DataFrame, total_rows: int, size: int) -> pa.Table:
    """Collect a sample of about ``size`` rows out of ``total_rows``, capped at ``2 * size``."""
    return (
        df.sample(min(1.0, size / max(total_rows, 1)), seed=0).limit(2 * size).toArrow()
    )


def score_all(
    df: DataFrame, probes: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply the kernel to every (row, probe) pair exactly once.

    A small probe table is broadcast, so the rows are scored without a shuffle. Otherwise both
    sides are shuffled into tiles.
    """
    probe_table = collect_if_small(probes, settings.BROADCAST_ROWS.value_for(probes))
    if probe_table is None:
        df, probes = (
            checkpoint(side.withColumn("cell", F.lit(0))) for side in (df, probes)
        )
        return score_by_cell(df, probes, kernel, schema)
    broadcast_probes = df.sparkSession.sparkContext.broadcast(probe_table)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(
            (batch for batch in batches if batch.num_rows), broadcast_probes.value
        )

    return df.mapInArrow(score_partition, schema).where(F.lit(probe_table.num_rows > 0))


def score_by_cell(
    df: DataFrame, probes: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply the kernel to every (row, probe) pair in the same ``cell`` exactly once.

    A cell that is too large for one task on either side is split into a grid of tiles. Both
    DataFrames are scanned twice, so they should be materialised or checkpointed. The caller must
    bound the number of cells.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def score_tile(row_tile: pa.Table, probe_tile: pa.Table) -> pa.Table:
        if not row_tile.num_rows or not probe_tile.num_rows:
            return arrow_schema.empty_table()
        batches = row_tile.combine_chunks().to_batches(_BATCH_ROWS)
        scored = [batch.cast(arrow_schema) for batch in kernel(batches, probe_tile)]
        return pa.Table.from_batches(scored, arrow_schema)

    keys = ["cell"]
    grids = _oversized_cells(df, probes)
    if grids.num_rows:
        grids = F.broadcast(df.sparkSession.createDataFrame(grids))
        df = _assign_tiles(df, grids, dealt="_row_part", copied="_probe_part")
        probes = _assign_tiles(probes, grids, dealt="_probe_part", copied="_row_part")
        keys += ["_row_part", "_probe_part"]
    # Re-alias the columns to avoid ambiguous references when both sides share a lineage.
    probes = probes.toDF(*probes.columns)
    return (
        df.groupBy(*keys)
        .cogroup(probes.groupBy(*keys))
        .applyInArrow(score_tile, schema)
    )


def _oversized_cells(df: DataFrame, probes: DataFrame) -> pa.Table:
    """Return the number of row splits and probe splits for each cell that needs tiling.

    Tiles are sized to fit in one task and to give each shuffle partition several tiles.
    """
    tagged = df.selectExpr("cell", "true AS is_row").union(
        probes.selectExpr("cell", "false")
    )
    counts = tagged.groupBy("cell").agg(
        F.count_if("is_row"), F.count_if(~F.col("is_row"))
    )
    cells, row_counts, probe_counts = (
        column.to_numpy() for column in counts.toArrow().columns
    )

    target_tiles = _TILES_PER_PARTITION * settings.SHUFFLE_PARTITIONS.value_for(df)
    balanced_size = math.sqrt(row_counts.astype(float) @ probe_counts / target_tiles)
    tile_size = min(
        max(balanced_size, _SMALLEST_TILE_SIDE), settings.TILE_ROWS.value_for(df)
    )
    num_splits = np.ceil(np.maximum([row_counts, probe_counts], 1) / tile_size).astype(
        np.int32
    )
    grids = pa.table(
        {"cell": cells, "_row_parts": num_splits[0], "_probe_parts": num_splits[1]}
    )
    return grids.filter(num_splits.max(axis=0) > 1)


def _assign_tiles(
    df: DataFrame, grids: DataFrame, dealt: str, copied: str
) -> DataFrame:
    """Hash-partition rows along the ``dealt`` grid axis and replicate them along ``copied``."""
    num_buckets, num_replicas = (
        F.coalesce(f"{axis}s", F.lit(1)) for axis in (dealt, copied)
    )
    return df.join(grids, "cell", "left").select(
        *df.columns,
        F.pmod(F.hash(*df.columns), num_buckets).alias(dealt),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(copied),
    )
