"""Shuffle large numbers of small records as compressed Arrow batches ("parcels").

As Spark rows, records of a few bytes cost several times their size on disk and a microsecond
each. Each task therefore buffers its records and emits one parcel per bucket, and Spark groups the
parcels. When the bucket count exceeds the fan-out, the shuffle runs in multiple stages: records go
first to any bucket in the correct range, then to successively narrower ranges.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pactmill.functions.matrices import find_run_starts
from pactmill.llm.batches import run_lengths
from pactmill.settings import Setting

# Maximum number of destination buckets per task.
FAN_OUT = Setting("spark.pactmill.llm.fanOut", 1 << 15)

_GATHERED_BYTES = 16 << 20
_PARCEL_SCHEMA = "address bigint, size bigint, parcel binary"


def shuffle_by_key(
    df: DataFrame,
    map_fn: Callable[
        [Iterable[pa.RecordBatch]], Iterable[tuple[pa.RecordBatch, np.ndarray]]
    ],
    record_schema: pa.Schema,
    num_buckets: int,
    reduce_fn: Callable[[pa.RecordBatch], pa.Table],
    result_schema: str,
) -> DataFrame:
    """Map rows to records and integer keys with ``map_fn``, then apply ``reduce_fn`` per bucket.

    Equal keys go to the same bucket. The caller must ensure each bucket fits in a task's memory.
    """
    schema = record_schema.append(pa.field("bucket", pa.int64()))
    fan_out = max(FAN_OUT.value_for(df), 2)
    widths = [-(-num_buckets // fan_out)]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // fan_out))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucketed = (
            batch.append_column("bucket", keys % num_buckets)
            for batch, keys in map_fn(batches)
        )
        for records in _coalesce_batches(bucketed):
            yield _pack(records, widths[0], TaskContext.get().partitionId())

    def make_repack_fn(width: int) -> Callable[[pa.Table], pa.Table]:
        def repack(group: pa.Table) -> pa.Table:
            return pa.table(
                _pack(
                    _deserialise_batches(group, schema),
                    width,
                    group["address"][0].as_py(),
                )
            )

        return repack

    def reduce_bucket(group: pa.Table) -> pa.Table:
        return reduce_fn(_deserialise_batches(group, schema))

    parcels = df.mapInArrow(map_partition, _PARCEL_SCHEMA)
    for width in widths[1:]:
        parcels = parcels.groupBy("address").applyInArrow(
            make_repack_fn(width), _PARCEL_SCHEMA
        )
    return parcels.groupBy("address").applyInArrow(reduce_bucket, result_schema)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _GATHERED_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(records: pa.RecordBatch, width: int, origin: int) -> pa.RecordBatch:
    """Serialise and compress records into one parcel per range of ``width`` buckets.

    ``origin`` selects the destination bucket within each range. A record's address does not depend
    on input order, so task retries are safe.
    """
    addresses = records["bucket"].to_numpy() // width * width + origin % width
    order = np.argsort(addresses, kind="stable")
    records = records.take(order)
    addresses = addresses[order]
    starts = find_run_starts(addresses)
    codec = pa.Codec("zstd", compression_level=3)
    sizes = []
    parcels = []
    for start, length in zip(
        starts.tolist(), run_lengths(starts, len(records)).tolist()
    ):
        payload = records.slice(start, length).serialize()
        sizes.append(payload.size)
        parcels.append(codec.compress(payload, asbytes=True))
    columns = [
        addresses[starts],
        pa.array(sizes, pa.int64()),
        pa.array(parcels, pa.binary()),
    ]
    return pa.record_batch(columns, ["address", "size", "parcel"])


def _deserialise_batches(parcels: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    codec = pa.Codec("zstd")
    payloads = map(
        codec.decompress, parcels["parcel"].to_pylist(), parcels["size"].to_pylist()
    )
    return pa.concat_batches(
        [pa.ipc.read_record_batch(payload, schema) for payload in payloads]
    )
