import os
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.operators.embedding import HASHED_WORDS, Embedder, embed_text
from pactmill.operators.indexing import searchable
from pactmill.operators.vector_search import (
    count_matches,
    nearest_chunks,
    nearest_contracts,
)
from pactmill.plans.index import rebuild_index, sync_index
from pactmill.queries import index, streams
from pactmill.sources import tables
from pactmill.sources.inputs import read_table
from pactmill.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.support.embedders import make_counting_embedder
from tests.support.odd_rows import vector
from tests.support.tables import clauses, make_df


def test_default_embeddings_are_normalized_and_reflect_word_overlap(spark, small_dir):
    chunks = index.index_build(spark, small_dir).collect()
    embeddings_by_text = {}
    for chunk in chunks:
        assert chunk.model_id == HASHED_WORDS.model_id
        assert (
            embeddings_by_text.setdefault(chunk.chunk_text, chunk.embedding)
            == chunk.embedding
        )
        if any(map(str.isalpha, chunk.chunk_text)):
            assert np.linalg.norm(chunk.embedding) == pytest.approx(1, abs=1e-5)

    embedded = [
        (set(text.split()), np.array(embedding))
        for text, embedding in embeddings_by_text.items()
        if embedding
    ]
    related, unrelated = [], []
    for (words, embedding), (other_words, other_embedding) in combinations(embedded, 2):
        overlap = len(words & other_words)
        if 2 * overlap > max(len(words), len(other_words)):
            related.append(embedding @ other_embedding)
        elif not overlap:
            unrelated.append(embedding @ other_embedding)
    assert np.mean(related) > np.mean(unrelated) + 0.5


def test_index_build_recovers_from_worker_crashes(spark, small_dir, tiny_limits):
    batches = []

    def encode(texts):
        batches.append(texts)
        if TaskContext.get().attemptNumber() == 0 and len(batches) == 4:
            os._exit(1)
        return HASHED_WORDS.encode(texts)

    retried_df = index.index_build(
        spark, small_dir, embedder=HASHED_WORDS._replace(encode=encode)
    )
    assert_same_rows(retried_df, index.index_build(spark, small_dir))


def test_streaming_embeddings_match_batch_rebuild(spark, small_dir):
    streamed_df = streams.stream_index_append(spark, small_dir)
    rebuilt_df = index.index_build(spark, small_dir).join(
        streamed_df, "chunk_id", "left_semi"
    )
    assert_same_rows(streamed_df, rebuilt_df)


def test_search_finds_clause_with_matching_words(spark, odd_dir):
    questions = make_df(
        spark, "review_questions", [{"question_id": 1, "query_text": "fees: notice of"}]
    )
    matches = nearest_chunks(
        index.index_build(spark, odd_dir), embed_text(questions, "query_text"), k=1
    )
    assert collect_sorted_rows(matches, "chunk_text", "distance") == [
        ("Notice of FEES", 0.0)
    ]


@pytest.mark.parametrize("width", [32, 1_024])
def test_sync_embeds_incrementally_and_is_idempotent(spark, odd_dir, warehouse, width):
    embedder, embed_count = make_counting_embedder(spark, width)
    actions = index.index_snapshot_sync(spark, odd_dir, warehouse.location, embedder)
    to_embed = collect_sorted_rows(
        actions.where("action IN ('insert', 'reembed')"), "chunk_id"
    )
    assert embed_count.value == len(to_embed)

    entries = warehouse.read(tables.CLAUSE_INDEX)
    expected = run_reference_sql("indexed_chunks", odd_dir)
    assert_same_rows(
        entries.where("NOT deleted").select(*expected.column_names), expected
    )
    assert collect_sorted_rows(searchable(entries, "counting"), "chunk_id") == to_embed
    imported_embeddings = dict(
        collect_sorted_rows(searchable(entries, "imported"), "chunk_id", "embedding")
    )
    assert imported_embeddings == {
        2: vector(1),
        3: vector(3),
        7: pytest.approx(vector(0.8, 0.6)),
    }

    rerun_actions = index.index_snapshot_sync(
        spark, odd_dir, warehouse.location, embedder
    )
    assert collect_sorted_rows(rerun_actions.groupBy("action").count()) == [
        ("keep", expected.num_rows)
    ]
    assert embed_count.value == len(to_embed)


def test_sync_scales_sort_partitions_with_row_count(
    spark, odd_dir, tiny_limits, monkeypatch, capsys
):
    original_write = Warehouse._write

    def explain_and_write(self, table, df, name):
        df.explain()
        return original_write(self, table, df, name)

    monkeypatch.setattr(Warehouse, "_write", explain_and_write)
    row_count = read_table(spark, odd_dir, "contract_elements").count()
    spark.conf.set(settings.SORT_ROWS.key, row_count // 6)
    try:
        actions = index.index_snapshot_sync(spark, odd_dir)
    finally:
        spark.conf.unset(settings.SORT_ROWS.key)
    actions.explain()

    plans = capsys.readouterr().out
    assert (
        min(map(int, re.findall(r"Exchange hashpartitioning\(\S+, (\d+)\)", plans))) > 6
    )
    # A partial window group limit would sort an entire input split, regardless of its row count.
    assert not re.search(r"row_number\(\), 1, Partial", plans)
    assert_same_rows(actions, run_reference_sql("index_snapshot_sync", odd_dir))


def test_embedding_failures_are_recorded_and_retried_on_next_sync(spark, warehouse):
    def encode_with_failures(batch):
        if "refused" in batch.to_pylist():
            raise PermissionError("not this one")
        return [[np.nan if text == "endless" else 1, 1] for text in batch.to_pylist()]

    elements = make_df(
        spark, "contract_elements", clauses("fine", "refused", "endless", "good")
    )
    rebuild_index(elements, warehouse, Embedder("choosy", encode_with_failures, 2))
    entries = warehouse.read(tables.CLAUSE_INDEX)
    assert collect_sorted_rows(
        entries.selectExpr("chunk_id", "isnull(embedding) AS no", "embedding_error")
    ) == [
        (0, False, None),
        (1, True, "PermissionError: not this one"),
        (2, True, "the vector is not finite"),
        (3, False, None),
    ]
    actions = collect_sorted_rows(sync_index(elements, warehouse), "chunk_id", "action")
    assert actions == list(enumerate(["keep", "reembed", "reembed", "keep"]))


def test_embedding_dimension_mismatch_raises(spark, odd_dir):
    with pytest.raises(PySparkException, match="instead of"):
        index.index_build(spark, odd_dir, embedder=HASHED_WORDS._replace(dimension=32))


def test_search_only_matches_embeddings_from_same_model(spark):
    def make_df_with_model_id(table_name, rows, key):
        return make_df(spark, table_name, rows).withColumn(
            "model_id", F.expr(f"string({key} div 10)")
        )

    vectors = {1: vector(1), 10: vector(1, 1), 11: vector(0, 1)}
    rows = [
        {"chunk_id": key, "path": "a", "embedding": embedding}
        for key, embedding in vectors.items()
    ]
    chunks = make_df_with_model_id("clause_index", rows, "chunk_id").coalesce(1)
    rows = [
        {"question_id": key, "query_text": "q", "embedding": vector(1)}
        for key in (10, 20)
    ]
    questions = make_df_with_model_id("review_questions", rows, "question_id")

    assert collect_sorted_rows(
        nearest_chunks(chunks, questions), "question_id", "chunk_id"
    ) == [(10, 10), (10, 11)]
    assert collect_sorted_rows(
        nearest_contracts(chunks, questions), "question_id", "chunk_id"
    ) == [(10, 10)]
    assert collect_sorted_rows(count_matches(chunks, questions, 0.6)) == [
        (10, 1, 1, 0.707107),
        (20, 0, 0, None),
    ]
    assert collect_sorted_rows(
        count_matches(chunks, questions.where("question_id = 20"), 0.6)
    ) == [(20, 0, 0, None)]


def test_rebuild_overwrites_synced_index(spark, odd_dir, warehouse):
    elements = read_table(spark, odd_dir, "contract_elements")
    rebuild_index(elements.where("element_id < 10"), warehouse)
    sync_index(elements, warehouse)
    rebuilt_df = rebuild_index(elements.where("element_id = 7"), warehouse)
    assert collect_sorted_rows(rebuilt_df, "chunk_id") == [(7,)]
    assert spark.table(warehouse.register(tables.CLAUSE_INDEX)).count() == 1


def test_invalid_entries_are_quarantined_with_original_data(spark, odd_dir, warehouse):
    index.index_vector_validation(spark, odd_dir, warehouse.location)
    quarantined_df = warehouse.read(
        tables.get_quarantine_table(tables.CLAUSE_INDEX)
    ).where("chunk_id = 31")
    assert collect_sorted_rows(quarantined_df, "embedding", "problems") == [
        (vector(-1), ["no_text", "no_lineage"])
    ]
