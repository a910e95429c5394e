"""Validate index cells and approximate nearest-neighbour search against NumPy brute force."""

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from pactmill.functions.matrices import to_unit_matrix
from pactmill.operators.neighbours import search_requests
from pactmill.plans.index import load_cell_index
from pactmill.queries import search
from pactmill.queries.index import index_cells
from pactmill.sources import tables
from pactmill.sources.inputs import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import read_rows, get_valid_vectors, write_table


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory) -> str:
    """Write unclustered vectors where a third are identical and another third share a contract."""
    input_dir = tmp_path_factory.mktemp("skewed")
    vectors = np.random.default_rng(0).standard_normal((900, 64))
    vectors[::3] = vectors[0]
    chunks = [
        {
            "chunk_id": n,
            "path": "omnibus" if n % 3 == 1 else f"p{n // 9}",
            "embedding": vector,
        }
        for n, vector in enumerate(vectors[:720].tolist())
    ]
    queries = [
        {"request_id": n, "question_id": n, "query_text": "q", "embedding": vector}
        for n, vector in enumerate(vectors[720:].tolist())
    ]
    write_table(input_dir, "clause_index", chunks)
    write_table(input_dir, "search_requests", queries)
    write_table(input_dir, "review_questions", queries[:20])
    return str(input_dir)


@pytest.fixture(params=["data_dir", "skewed_dir", "odd_dir", "empty_dir", "tiled"])
def folder(request) -> str:
    if request.param == "tiled":
        request.getfixturevalue("tiny_limits")
        return request.getfixturevalue("small_dir")
    return request.getfixturevalue(request.param)


def read_indexed_chunks(input_dir):
    return get_valid_vectors(read_rows(input_dir, "clause_index"), "chunk_id")


def check_neighbours(rows, query_ids, target_ids, distances, k_values):
    """Validate (query, rank, target, distance) rows against a query-by-target distance matrix."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, target_id, distance in rows:
        neighbours_by_query[query_id].append((distance, target_id))
        assert rank == len(neighbours_by_query[query_id])

    target_index = {target_id: i for i, target_id in enumerate(target_ids)}
    top_k_hits = 0
    for query_id, exact_distances, k in zip(query_ids, distances, k_values):
        neighbours = neighbours_by_query.pop(query_id, [])
        assert (
            len(set(neighbours))
            == len(neighbours)
            == min(k, np.isfinite(exact_distances).sum())
        )
        assert neighbours == sorted(neighbours)
        for distance, target_id in neighbours:
            assert distance == pytest.approx(
                exact_distances[target_index[target_id]], abs=1e-6
            )
            top_k_hits += (
                distance <= np.sort(exact_distances)[len(neighbours) - 1] + 1e-6
            )
    assert not neighbours_by_query
    assert top_k_hits >= 0.93 * len(rows)


def test_approximate_search_meets_recall_threshold(spark, folder):
    chunks, vectors = read_indexed_chunks(folder)
    requests, query_vectors = get_valid_vectors(
        read_rows(folder, "search_requests"), "request_id"
    )
    requested_counts = [request["num_results"] for request in requests]
    k_values = [
        5 if count is None else min(max(count, 1), 10) for count in requested_counts
    ]
    result = search.approximate_search(spark, folder)
    check_neighbours(
        collect_sorted_rows(result, "request_id", "source_no", "chunk_id", "distance"),
        [request["request_id"] for request in requests],
        [chunk["chunk_id"] for chunk in chunks],
        1 - query_vectors @ vectors.T,
        k_values,
    )


def test_similar_clauses_come_from_other_contracts(spark, folder):
    chunks, vectors = read_indexed_chunks(folder)
    paths = np.array([chunk["path"] for chunk in chunks])
    chunk_keys = [(chunk["chunk_id"], chunk["path"]) for chunk in chunks]
    result = collect_sorted_rows(search.similar_clauses(spark, folder))
    neighbours = [(row[:2], 1, row[2:4], row[4]) for row in result]
    distances = np.where(paths[:, None] == paths, np.inf, 1 - vectors @ vectors.T)
    check_neighbours(
        neighbours, chunk_keys, chunk_keys, distances, [1] * len(chunk_keys)
    )


def test_similar_contracts_meets_recall_threshold(spark, folder):
    sums = defaultdict(float)
    for chunk, vector in zip(*read_indexed_chunks(folder)):
        sums[chunk["path"]] += vector
    means = np.array(
        [total / np.linalg.norm(total) for total in sums.values()]
    ).reshape(-1, 64)
    distances = 1 - means @ means.T
    np.fill_diagonal(distances, np.inf)
    neighbours = collect_sorted_rows(search.similar_contracts(spark, folder))
    check_neighbours(neighbours, list(sums), list(sums), distances, [3] * len(sums))


def test_raises_when_clustering_does_not_converge(spark, small_dir, monkeypatch):
    monkeypatch.setattr("pactmill.operators.cells._MAX_STEPS", 0)
    with pytest.raises(RuntimeError, match="not settled"):
        search.approximate_search(spark, small_dir)


def test_single_contract_has_no_neighbours(spark, tmp_path):
    rows = [
        {"chunk_id": n, "path": "only", "embedding": [n + 1.0] * 63 + [1.0]}
        for n in range(9)
    ]
    write_table(tmp_path, "clause_index", rows)
    assert search.similar_clauses(spark, str(tmp_path)).isEmpty()
    assert search.similar_contracts(spark, str(tmp_path)).isEmpty()


def test_reloaded_index_returns_same_results(spark, small_dir, warehouse):
    initial_df = search.approximate_search(spark, small_dir, warehouse.location)
    requests_df = read_table(spark, small_dir, "search_requests")
    assert_same_rows(
        search_requests(load_cell_index(warehouse), requests_df), initial_df
    )


def test_reloaded_index_reads_only_probed_cells(spark, data_dir, warehouse):
    initial_df = search.approximate_search(spark, data_dir, warehouse.location)
    predicate = f"request_id = {initial_df.first().request_id}"
    expected = initial_df.where(predicate).toArrow()
    request_df = read_table(spark, data_dir, "search_requests").where(predicate)
    index = load_cell_index(warehouse)
    probe_order = np.argsort(
        -to_unit_matrix(index.cells["centre"]) @ request_df.first().embedding
    )
    unprobed_cells = (
        index.cells["cell"].take(probe_order[max(index.visits, 10) :]).to_pylist()
    )

    assert len(unprobed_cells) > index.cells.num_rows / 2
    for cell_id in unprobed_cells:
        for path in Path(warehouse.location).glob(
            f"search_members/*/cell={cell_id}/part-*"
        ):
            path.write_bytes(b"deliberately not Parquet")
    assert_same_rows(search_requests(index, request_df), expected)


def test_recall_increases_with_search_effort(spark, folder):
    chunks, vectors = read_indexed_chunks(folder)
    rows_with_text = [
        row for row in read_rows(folder, "review_questions") if row["query_text"]
    ]
    questions, query_vectors = get_valid_vectors(rows_with_text, "question_id")
    report = (
        search.search_recall_report(spark, folder)
        .orderBy("question_id", "effort")
        .collect()
    )
    trials = [
        (question["question_id"], effort)
        for question in questions
        for effort in (1, 2, 3)
    ]
    assert [row[:2] for row in report] == trials

    for i, distances in enumerate(np.round(1 - query_vectors @ vectors.T, 6)):
        ranked_ids = [
            chunks[row]["chunk_id"] for row in np.argsort(distances, kind="stable")
        ]
        low, medium, full = effort_rows = report[3 * i : 3 * i + 3]
        for row in effort_rows:
            assert row.exact_ids == ranked_ids[:5]
            assert row.found_ids == sorted(row.found_ids, key=ranked_ids.index)
            assert len(row.found_ids) == min(5, row.examined)
            assert row.recall == len(set(row.found_ids) & set(ranked_ids[:5])) / len(
                ranked_ids[:5]
            )
        assert low.examined <= medium.examined <= full.examined == len(chunks)
        assert low.recall <= medium.recall <= full.recall == 1

    if len(chunks) >= 1_000:
        assert np.mean([row.examined for row in report[0::3]]) <= len(chunks) / 10
        assert np.mean([row.examined for row in report[1::3]]) <= len(chunks) / 3
        assert np.mean([row.recall for row in report[1::3]]) >= 0.9


@pytest.mark.parametrize("inputs", ["data_dir", "skewed_dir", "odd_dir"])
def test_index_converges_and_is_partitioned_by_cell(spark, request, warehouse, inputs):
    input_dir = request.getfixturevalue(inputs)
    chunks, vectors = read_indexed_chunks(input_dir)
    result = collect_sorted_rows(index_cells(spark, input_dir, warehouse.location))
    chunk_ids, cell_ids, reported_distances = map(np.array, zip(*result))
    num_cells = math.isqrt(len(chunks))
    assert list(chunk_ids) == [chunk["chunk_id"] for chunk in chunks]
    assert (
        set(cell_ids) <= set(range(num_cells)) and len(set(cell_ids)) >= 0.9 * num_cells
    )

    centroids = np.array(
        [
            centroid
            for _, centroid in collect_sorted_rows(warehouse.read(tables.CELL_CENTRES))
        ]
    )
    for cell_id in set(cell_ids):
        assert np.allclose(
            centroids[cell_id], vectors[cell_ids == cell_id].mean(axis=0)
        )
    squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assert np.allclose(
        reported_distances, squared_distances[np.arange(len(cell_ids)), cell_ids]
    )
    assert squared_distances.min(axis=1).sum() >= 0.98 * reported_distances.sum()
    random_centroids = np.random.default_rng(0).choice(
        vectors, num_cells, replace=False
    )
    assert (
        reported_distances.sum()
        <= np.square(vectors[:, None] - random_centroids).sum(axis=2).min(axis=1).sum()
    )
    assignments = {
        (vector.tobytes(), cell_id) for vector, cell_id in zip(vectors, cell_ids)
    }
    assert len(assignments) == len(dict(assignments))

    (partition_dir,) = Path(warehouse.location, tables.INDEX_BY_CELL.name).glob(
        f"*/cell={cell_ids[0]}"
    )
    assert spark.read.parquet(str(partition_dir)).count() == np.count_nonzero(
        cell_ids == cell_ids[0]
    )


def test_duplicate_vectors_do_not_collapse_cells(spark, tmp_path):
    vectors = np.ones((10_000, 64))
    vectors[:110] = np.random.default_rng(0).standard_normal((110, 64))
    rows = [
        {"chunk_id": n, "path": "p", "embedding": v}
        for n, v in enumerate(vectors.tolist())
    ]
    write_table(tmp_path, "clause_index", rows)
    assert index_cells(spark, str(tmp_path)).select("cell").distinct().count() >= 90
