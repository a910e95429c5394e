"""Tests for searching the warehouse index by query text, using synthetic clauses and questions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pactmill.learning.word_vectors import load_embedder
from pactmill.operators import stored_index
from pactmill.operators.embedding import HASHED_WORDS, embed_text
from pactmill.operators.stored_index import read_clause_entries, read_index
from pactmill.plans.answers import ask
from pactmill.plans.search import search_index
from pactmill.queries import index, models, search, streams
from pactmill.sources import tables
from pactmill.sources.scratch import stage
from tests.support.compare import collect_sorted_rows
from tests.support.embedders import make_counting_embedder
from tests.support.reads import with_read_counter
from tests.support.tables import clauses, make_df, read_rows, write_table


@pytest.mark.parametrize("inputs", ["small_dir", "odd_dir"])
def test_search_returns_top_k_across_batch_and_streamed_chunks(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    chunks = index.index_build(spark, input_dir).orderBy("chunk_id").collect()
    embedded = [chunk for chunk in chunks if chunk.embedding]
    vectors = np.array([chunk.embedding for chunk in embedded])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    questions = {
        row["question_id"]: row for row in read_rows(input_dir, "review_questions")
    }

    for row in search.search_built_index(spark, input_dir).collect():
        question = questions.pop(row.question_id)
        assert (row.index_chunks, row.left_out) == (
            len(chunks),
            len(chunks) - len(embedded),
        )
        if row.query_embedding is None:
            assert row.status == ("no_results" if question["query_text"] else "skipped")
            assert row.sources == []
            continue
        k = (
            5
            if question["num_results"] is None
            else min(max(question["num_results"], 1), 10)
        )
        cosines = vectors @ row.query_embedding / np.linalg.norm(row.query_embedding)
        nearest = sorted(
            zip(np.round(1 - cosines, 6), (chunk.chunk_id for chunk in embedded))
        )[:k]
        assert [(source.distance, source.chunk_id) for source in row.sources] == nearest
        assert row.status == "found"
    assert not questions


@pytest.mark.parametrize("width", [32, 1_024])
def test_streamed_clauses_are_searchable_and_embedded_once(
    spark, tmp_path, warehouse, width
):
    embedder, embed_count = make_counting_embedder(spark, width)
    write_table(tmp_path, "clause_index", [])
    write_table(tmp_path, "contract_elements", clauses("Rent is due."))
    index.index_build(spark, str(tmp_path), warehouse.location, embedder)
    for _ in range(2):
        write_table(
            tmp_path, "contract_elements", clauses("Rent is due.", "Pets are welcome.")
        )
        streams.stream_index_append(spark, str(tmp_path), warehouse.location, embedder)
    assert embed_count.value == 2

    answers = ask(
        warehouse, "Pets are welcome.", "Rent is due.", num_results=1, embedder=embedder
    )
    quotes = [
        answer.split('"')[1]
        for _, answer in collect_sorted_rows(answers, "question_id", "answer")
    ]
    assert quotes == ["Pets are welcome.", "Rent is due."]


@pytest.mark.parametrize(
    "later_job", [streams.stream_index_changes, search.search_built_index]
)
def test_chunks_streamed_before_index_creation_are_retained(
    spark, odd_dir, warehouse, later_job
):
    streamed = collect_sorted_rows(
        streams.stream_index_append(spark, odd_dir, warehouse.location), "chunk_id"
    )
    later_job(spark, odd_dir, warehouse.location)
    entries = read_clause_entries(warehouse, HASHED_WORDS.model_id)
    assert streamed and set(streamed) < set(collect_sorted_rows(entries, "chunk_id"))


def test_merging_streamed_chunks_does_not_shuffle_embeddings(
    spark, tmp_path, warehouse, capsys
):
    elements = clauses(*(f"Rent is due on day {day}." for day in range(2_000)))
    write_table(tmp_path, "clause_index", [])
    write_table(tmp_path, "contract_elements", elements[:10])
    index.index_build(spark, str(tmp_path), warehouse.location)
    write_table(tmp_path, "contract_elements", elements[10:])
    streams.stream_index_append(spark, str(tmp_path), warehouse.location)

    # Set the threshold too low for Spark to auto-broadcast the streamed chunk IDs.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 1_000)
    try:
        entries = read_index(warehouse, HASHED_WORDS.model_id)
        entries.explain("formatted")
        assert collect_sorted_rows(entries, "chunk_id") == [
            (day,) for day in range(2_000)
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.search(r"Exchange\nInput .*embedding", capsys.readouterr().out)


@pytest.mark.parametrize("tiled", [False, True])
@pytest.mark.parametrize("texts", [["fees", "notice", None], [None, ""]])
def test_search_scans_index_once_for_results_and_counts(
    spark, odd_dir, warehouse, request, monkeypatch, tiled, texts
):
    chunks = index.index_build(spark, odd_dir, warehouse.location)
    counts = chunks.count(), chunks.where("embedding IS NULL").count()
    if tiled:
        request.getfixturevalue("tiny_limits")
    rows_read = spark.sparkContext.accumulator(0)
    entries = with_read_counter(rows_read, read_index(warehouse, HASHED_WORDS.model_id))
    monkeypatch.setattr("pactmill.plans.search.read_index", lambda *_: entries)

    questions = [{"question_id": i, "query_text": text} for i, text in enumerate(texts)]
    results = search_index(
        make_df(spark, "review_questions", questions), warehouse
    ).collect()
    assert [(row.index_chunks, row.left_out) for row in results] == [counts] * len(
        texts
    )
    assert all(bool(row.sources) == bool(texts[row.question_id]) for row in results)
    assert rows_read.value == counts[0]


def test_only_unsearchable_chunks_are_compared_with_streamed_chunks(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    write_table(tmp_path, "clause_index", [])
    write_table(
        tmp_path,
        "contract_elements",
        2 * clauses("kept", "gone", "other", "none", None),
    )
    index.index_build(spark, str(tmp_path), warehouse.location)
    updates = {
        "deleted": F.expr("chunk_id = 1"),
        "model_id": F.expr(
            "CASE chunk_id WHEN 2 THEN 'other' WHEN 3 THEN NULL ELSE model_id END"
        ),
    }
    warehouse.replace(
        tables.CLAUSE_INDEX, warehouse.read(tables.CLAUSE_INDEX).withColumns(updates)
    )
    streams.stream_index_append(spark, str(tmp_path), warehouse.location)

    def explain_and_stage(df):
        df.explain("formatted")
        return stage(df)

    monkeypatch.setattr(stored_index, "stage", explain_and_stage)
    entries = read_clause_entries(warehouse, HASHED_WORDS.model_id)
    assert collect_sorted_rows(entries, "chunk_id", "model_id", "deleted") == [
        (chunk_id, HASHED_WORDS.model_id, False) for chunk_id in range(4)
    ]
    assert re.search(
        r"PushedFilters: .*Not\(EqualNullSafe\(model_id", capsys.readouterr().out
    )


def test_rebuild_during_micro_batch_does_not_duplicate_chunks(
    spark, tmp_path, warehouse, monkeypatch
):
    def rebuild_and_embed(df, embedder):
        index.index_build(spark, str(tmp_path), warehouse.location)
        return embed_text(df, embedder=embedder)

    write_table(tmp_path, "clause_index", [])
    write_table(
        tmp_path, "contract_elements", clauses("Rent is due.", "Pets are welcome.")
    )
    monkeypatch.setattr("pactmill.streaming.index.embed_text", rebuild_and_embed)
    streams.stream_index_append(spark, str(tmp_path), warehouse.location)
    assert collect_sorted_rows(
        read_index(warehouse, HASHED_WORDS.model_id), "chunk_id"
    ) == [(0,), (1,)]


def test_search_with_trained_embedder(spark, odd_dir, warehouse):
    models.learn_clause_embedder(spark, odd_dir, warehouse.location)
    embedder = load_embedder(warehouse.read(tables.WORD_VECTORS))
    index.index_build(spark, odd_dir, warehouse.location, embedder)
    assert (
        '"Notice of FEES"'
        in ask(warehouse, "notice of fees", embedder=embedder).first().answer
    )


def test_ask_reports_status_error_and_excluded_chunk_count(spark, odd_dir, warehouse):
    def failing_encode(texts):
        raise ConnectionError("refused")

    columns = ("question_id", "status", "error", "left_out")
    assert collect_sorted_rows(ask(warehouse, "fees", ""), *columns) == [
        (1, "index_syncing", None, 0),
        (2, "skipped", None, 0),
    ]
    index.index_snapshot_sync(spark, odd_dir, warehouse.location)
    active_df = warehouse.read(tables.CLAUSE_INDEX).where("NOT deleted")
    excluded_count = active_df.where(
        "model_id = 'imported' OR embedding IS NULL"
    ).count()
    assert excluded_count and collect_sorted_rows(ask(warehouse, "fees"), *columns) == [
        (1, "answered", None, excluded_count)
    ]
    failed_df = ask(
        warehouse, "fees", embedder=HASHED_WORDS._replace(encode=failing_encode)
    )
    assert collect_sorted_rows(failed_df, *columns) == [
        (1, "search_error", "ConnectionError: refused", excluded_count)
    ]
