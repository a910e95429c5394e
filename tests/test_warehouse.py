from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from pactmill.scale.joins import upsert
from pactmill.sources.catalog import TableSpec
from pactmill.sources.folders import Folder
from pactmill.sources.scratch import (
    IterationState,
    checkpoint,
    get_shared_folder,
    staged,
)
from pactmill.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows

BATCH_TABLE = TableSpec("plain", "silver", "It's a \\ test table")
STREAMED_TABLE = TableSpec("streamed", "gold", "A streamed test table", streamed=True)


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "id int, value string").coalesce(1)


def read_catalog_rows(warehouse, table):
    return collect_sorted_rows(
        warehouse.spark.table(warehouse.register(table)), "id", "value"
    )


def list_snapshot_folders(warehouse, table):
    return sorted(Path(warehouse.location, table.name).glob("v*"))


def test_replace_publishes_rows_and_table_metadata(spark, warehouse):
    warehouse.replace(BATCH_TABLE, rows(spark, (1, "old")))
    assert read_catalog_rows(warehouse, BATCH_TABLE) == [(1, "old")]
    assert collect_sorted_rows(
        warehouse.replace(BATCH_TABLE, rows(spark, (2, "new")))
    ) == [(2, "new")]
    assert read_catalog_rows(warehouse, BATCH_TABLE) == [(2, "new")]
    assert warehouse.database.describe(BATCH_TABLE) == BATCH_TABLE


def test_replace_allows_schema_changes(spark, warehouse):
    warehouse.replace(BATCH_TABLE, rows(spark, (1, "old")))
    warehouse.replace(BATCH_TABLE, spark.range(1))
    assert spark.table(warehouse.register(BATCH_TABLE)).columns == ["id"]


def test_failed_write_preserves_previous_snapshot(spark, warehouse):
    warehouse.replace(BATCH_TABLE, rows(spark, (1, "old")))
    failing_df = rows(spark, (2, "a"), (3, "b")).where("assert_true(id < 3) IS NULL")
    with pytest.raises(PySparkException):
        warehouse.replace(BATCH_TABLE, failing_df)
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.location).read(BATCH_TABLE)
    ) == [(1, "old")]
    assert read_catalog_rows(warehouse, BATCH_TABLE) == [(1, "old")]
    assert collect_sorted_rows(
        warehouse.replace(BATCH_TABLE, rows(spark, (4, "c")))
    ) == [(4, "c")]


def test_uncommitted_batch_is_ignored(spark, warehouse, monkeypatch):
    warehouse.append(STREAMED_TABLE, rows(spark, (1, "a")), 0)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "rename_own")
        warehouse.append(STREAMED_TABLE, rows(spark, (2, "never published")), 1)
    restarted = Warehouse(spark, warehouse.location, "restarted_after_crash")
    assert collect_sorted_rows(restarted.read(STREAMED_TABLE)) == [(1, "a")]
    restarted.append(STREAMED_TABLE, rows(spark, (2, "b")), 1)
    expected = [(1, "a"), (2, "b")]
    assert (
        collect_sorted_rows(restarted.read(STREAMED_TABLE))
        == read_catalog_rows(restarted, STREAMED_TABLE)
        == expected
    )


def test_batch_replay_is_idempotent(spark, warehouse):
    warehouse.append(STREAMED_TABLE, rows(spark, (1, "a")), 0)
    warehouse.append(STREAMED_TABLE, rows(spark, (2, "b")), 1)
    assert collect_sorted_rows(
        warehouse.append(STREAMED_TABLE, rows(spark, (2, "again")), 1)
    ) == [(2, "b")]
    expected = [(1, "a"), (2, "b")]
    assert (
        collect_sorted_rows(warehouse.read(STREAMED_TABLE))
        == read_catalog_rows(warehouse, STREAMED_TABLE)
        == expected
    )
    assert collect_sorted_rows(warehouse.read_batch(STREAMED_TABLE, 0)) == [(1, "a")]
    assert warehouse.has_batch(STREAMED_TABLE, 1) and not warehouse.has_batch(
        STREAMED_TABLE, 2
    )


def test_upsert_into_same_table_keeps_previous_snapshot_readable(spark, warehouse):
    previous_df = warehouse.replace(BATCH_TABLE, rows(spark, (1, "a"), (2, "a")))
    warehouse.replace(
        BATCH_TABLE, upsert(previous_df, rows(spark, (1, "b"), (3, "b")), "id")
    )
    expected = [(1, "b"), (2, "a"), (3, "b")]
    assert (
        collect_sorted_rows(warehouse.read(BATCH_TABLE))
        == read_catalog_rows(warehouse, BATCH_TABLE)
        == expected
    )
    assert collect_sorted_rows(previous_df) == [(1, "a"), (2, "a")]


def test_cleanup_removes_only_snapshots_from_current_run(spark, warehouse):
    warehouse.replace(BATCH_TABLE, rows(spark, (0, "earlier run")))
    restarted = Warehouse(spark, warehouse.location)
    for i in range(4):
        restarted.replace(BATCH_TABLE, rows(spark, (i, "later run")))
    assert [
        int(folder.name[1:]) for folder in list_snapshot_folders(warehouse, BATCH_TABLE)
    ] == [1, 4, 5]


def test_existing_table_can_be_registered_in_new_catalog(spark, warehouse):
    warehouse.replace(BATCH_TABLE, rows(spark, (1, "a")))
    assert read_catalog_rows(
        Warehouse(spark, warehouse.location, "another_catalog"), BATCH_TABLE
    ) == [(1, "a")]


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    table_name = warehouse.database.name_of(BATCH_TABLE)
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="is taken"):
        warehouse.replace(BATCH_TABLE, rows(spark, (1, "a")))
    assert spark.table(table_name).count() == 3


def test_raises_on_missing_table_or_wrong_write_mode(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.read(BATCH_TABLE)
    with pytest.raises(ValueError, match="only be replaced"):
        warehouse.append(BATCH_TABLE, rows(spark, (1, "a")), 0)
    with pytest.raises(ValueError, match="only be appended"):
        warehouse.replace(STREAMED_TABLE, rows(spark, (1, "a")))


def test_default_warehouse_and_checkpoints_use_shared_folder(spark):
    assert Warehouse(spark).location.startswith(get_shared_folder(spark))
    assert checkpoint(spark.range(3)).count() == 3
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3).coalesce(1)) as staged_df:
        (file,) = (Path(urlparse(uri).path) for uri in staged_df.inputFiles())
        assert staged_df.count() == 3 and file.exists()
    assert not file.parent.exists() and file.parents[1].exists()


def test_iteration_state_retains_only_latest_result(spark):
    state = IterationState(spark)
    initial_df = state.advance(spark.range(3).coalesce(1))
    (file,) = (Path(urlparse(uri).path) for uri in initial_df.inputFiles())
    assert (
        state.advance(initial_df.where("id > 0")).count() == 2
        and not file.parent.exists()
    )


def test_local_mode_uses_temp_dir_only_if_checkpoint_dir_is_unset(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    for conf in ({"spark.checkpoint.dir": "hdfs:///shared"}, {}):
        assert (
            get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
            == checkpoint_dirs[-1]
        )
    assert (
        checkpoint_dirs[0] == "hdfs:///shared"
        and Path(checkpoint_dirs[1]).parent == tmp_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
