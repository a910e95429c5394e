"""Tests for streaming a landing folder through an arrival log. All files are synthetic."""

import os
from pathlib import Path

import pytest

from pactmill.sources import tables
from pactmill.sources.arrivals import ArrivalLog
from pactmill.sources.inputs import read_landing_folder, stream_landing_folder
from pactmill.streaming.bronze import start_bronze_ingest
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing #1").mkdir()
    return tmp_path / "landing #1"


def write_landing_files(
    landing: Path, files: dict[str, bytes], modified: float = 1_700_000_000.1234
) -> None:
    for name, content in files.items():
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_bytes(content)
        os.utime(landing / name, (modified, modified))


def stream_with_arrival_log(landing: Path, warehouse, **options):
    arrival_log = ArrivalLog(warehouse, tables.BRONZE_FILES)
    return stream_landing_folder(
        warehouse.spark, str(landing), log=arrival_log, **options
    )


def assert_bronze_matches_folder(landing: Path, warehouse) -> None:
    expected = read_landing_folder(warehouse.spark, str(landing))
    actual = warehouse.read(tables.BRONZE_FILES)
    assert actual.dtypes == expected.dtypes and collect_sorted_rows(
        actual
    ) == collect_sorted_rows(expected)


def test_files_are_ingested_exactly_once_without_driver_tracking(landing, warehouse):
    edge_case_files = {
        "a/b/lease.gz": b"plain",
        "y=1/é #2%20.pdf": b"\xff",
        "_tmp/x": b"x",
        "empty": b"",
    }
    write_landing_files(landing, edge_case_files | {"long lease": bytes(9 << 20)})
    start_bronze_ingest(
        stream_with_arrival_log(landing, warehouse), warehouse
    ).awaitTermination()

    # Delete the commit record to force a replay of the batch, then add a backdated file.
    checkpoint_dir = Path(warehouse.stream_checkpoint("bronze_ingest"))
    (checkpoint_dir / "commits/0").unlink()
    (checkpoint_dir / "commits/.0.crc").unlink()
    write_landing_files(landing, {"a/late lease": b"plain"}, modified=1e3)
    start_bronze_ingest(
        stream_with_arrival_log(landing, warehouse), warehouse
    ).awaitTermination()

    assert_bronze_matches_folder(landing, warehouse)
    source_log = "".join(
        entry.read_text() for entry in checkpoint_dir.glob("sources/0/[0-9]*")
    )
    assert source_log.count('"path"') == 2 and "lease" not in source_log


def test_running_stream_ingests_new_files_in_bounded_batches(landing, warehouse):
    stream_df = stream_with_arrival_log(landing, warehouse, batch_bytes=4)
    query = start_bronze_ingest(stream_df, warehouse, every="0 seconds")
    try:
        write_landing_files(landing, {"a/one": b"rent", "a/two": b"term"})
        stream_with_arrival_log(landing, warehouse, batch_bytes=4)
        query.processAllAvailable()
    finally:
        query.stop()
    # The first batch is the initial snapshot of the folder, which was empty.
    batch_ids = range(warehouse.batch_count(tables.BRONZE_FILES))
    assert [
        warehouse.read_batch(tables.BRONZE_FILES, n).count() for n in batch_ids
    ] == [0, 1, 1]
    assert_bronze_matches_folder(landing, warehouse)


def test_arrival_log_skips_previously_ingested_and_deleted_files(landing, warehouse):
    write_landing_files(landing, {"old": b"rent"})
    unlogged_stream_df = stream_landing_folder(warehouse.spark, str(landing))
    start_bronze_ingest(unlogged_stream_df, warehouse).awaitTermination()

    write_landing_files(landing, {"new": b"term", "withdrawn": b"fees"})
    stream_df = stream_with_arrival_log(landing, warehouse)
    (landing / "withdrawn").unlink()
    start_bronze_ingest(stream_df, warehouse).awaitTermination()
    assert_bronze_matches_folder(landing, warehouse)
