"""Check that streams match a single batch run regardless of batching, restarts and crashes."""

import os
import random
import re
import time
from pathlib import Path

import pytest
from pactmill.operators.stored_index import read_clause_entries
from pactmill.queries import layers, streams
from pactmill.sources import scratch
from pactmill.sources.warehouse import Warehouse
from pactmill.streaming.batches import held_for_lookup, build_id_range_filter
from pactmill.streaming.insights import read_live_insights, start_gold_refresh
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.reads import with_read_counter
from tests.support.tables import clauses, write_table

# Each case is (job, reference SQL name, streaming source tables).
STREAM_CASES = [
    (layers.bronze_file_ingest, "bronze_file_ingest", ["contract_files"]),
    (streams.stream_gold_refresh, "stream_gold_refresh", ["contract_elements"]),
    (streams.stream_quality_windows, "stream_quality_windows", ["contract_elements"]),
    (
        streams.stream_files_to_dashboard,
        "stream_files_to_dashboard",
        ["contract_files"],
    ),
    (streams.stream_index_append, "appended_chunks", ["contract_elements"]),
    (streams.stream_index_changes, "stream_index_changes", ["chunk_changes"]),
    (streams.stream_standing_questions, "stream_standing_questions", ["clause_index"]),
    (
        streams.stream_answer_log,
        "stream_answer_log",
        ["search_requests", "model_replies"],
    ),
]
PARAMETRIZE_STREAMS = pytest.mark.parametrize(
    "job, sql, streamed", STREAM_CASES, ids=[job.__name__ for job, *_ in STREAM_CASES]
)


def write_static_tables(input_dir: Path, streamed: list[str]) -> None:
    for name in {"clause_index", "review_questions"} - set(streamed):
        write_table(input_dir, name, EDGE_CASE_ROWS[name])


def write_input_batch(
    input_dir: Path, streamed: list[str], batch_index: int, num_batches: int
) -> None:
    """Write one batch of shuffled rows, backdating its mtime to years before the previous batch."""
    for name in streamed:
        rows = random.Random(name).sample(
            EDGE_CASE_ROWS[name], len(EDGE_CASE_ROWS[name])
        )
        mtime = time.time() - batch_index * 10**8
        os.utime(
            write_table(input_dir, name, rows[batch_index::num_batches]), (mtime, mtime)
        )


def assert_stream_matches_sql(spark, job, sql_name, input_dir: Path) -> None:
    expected = run_reference_sql(sql_name, input_dir)
    result = job(spark, str(input_dir), str(input_dir / "warehouse"))
    assert_same_rows(result.select(*expected.column_names), expected)


def test_late_row_does_not_widen_id_range_filter(spark):
    batch_df = spark.range(90_000, 90_010).union(spark.range(5, 6))
    assert collect_sorted_rows(
        spark.range(100_000).where(build_id_range_filter(batch_df, "id"))
    ) == collect_sorted_rows(batch_df)


def test_new_chunks_are_read_back_once_without_reshuffling(
    spark, tmp_path, tiny_limits, monkeypatch, capsys
):
    original_write = Warehouse._write
    original_written_to = scratch._written_to
    rows_read = spark.sparkContext.accumulator(0)

    def explain_and_write(self, table, rows, name):
        rows.explain("formatted")
        return original_write(self, table, rows, name)

    monkeypatch.setattr(Warehouse, "_write", explain_and_write)
    monkeypatch.setattr(
        scratch,
        "_written_to",
        lambda *args: with_read_counter(rows_read, original_written_to(*args)),
    )
    write_table(tmp_path, "clause_index", [{"chunk_id": 1}])
    write_table(
        tmp_path, "contract_elements", 2 * clauses("rent", "pets", "fees", None, " ")
    )

    assert collect_sorted_rows(
        streams.stream_index_append(spark, str(tmp_path)), "chunk_id"
    ) == [(0,), (2,)]
    assert rows_read.value == 3
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and not re.search(
        r"Exchange\nInput .*chunk_text", plan
    )


@pytest.mark.parametrize("ids", [[], [None], [-7, 5, 5, 90_000]])
def test_cached_batch_preserves_edge_case_ids_and_is_unpersisted(spark, ids):
    batch_df = spark.createDataFrame([(row_id,) for row_id in ids], "id bigint")
    with held_for_lookup(batch_df, "id") as (cached_df, range_filter):
        assert collect_sorted_rows(cached_df) == [(row_id,) for row_id in ids]
        assert collect_sorted_rows(batch_df.where(range_filter)) == collect_sorted_rows(
            batch_df.dropna()
        )
        assert spark.range(6, 90_000).where(range_filter).isEmpty()
    assert not batch_df.storageLevel.useDisk


def test_changes_embed_only_new_texts(spark, odd_dir, warehouse):
    streams.stream_index_changes(spark, odd_dir, warehouse.location)
    entries_df = read_clause_entries(warehouse)
    changed_df = entries_df.where("last_change_id > 0 AND size(embedding) > 0")
    assert collect_sorted_rows(changed_df, "chunk_id", "model_id") == [
        (3, "imported"),
        (7, "imported"),
        (50, "hashed-words-64-v1"),
    ]
