"""Compare each job with its reference SQL on generated, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pactmill.__main__ import get_available_jobs
from tests.support.compare import SQL_FILES, assert_same_rows, run_reference_sql

JOBS = get_available_jobs()

# Reference queries that cover a job's output except for its implementation-defined columns.
PARTIAL_SQL_TO_JOB = {
    "appended_chunks": "stream_index_append",
    "gold_figures": "gold_insights",
    "indexed_chunks": "index_build",
    "layer_sizes": "layers_full_refresh",
    "scored_lines": "files_to_elements",
    "user_prompts": "build_prompts",
}

# Jobs that switch strategy for large tables or skewed keys.
SIZE_AWARE_JOBS = """
    citation_audit classify_clauses clause_coverage clause_rule_accuracy contract_explorer
    contract_level_search dashboard_refresh document_lineage duplicate_uploads field_conflicts
    files_to_cited_sources filter_contracts filtered_search hybrid_search keyword_search
    name_collisions party_networks question_match_counts quote_grounding review_queue
    semantic_search stale_sources stream_answer_log stream_standing_questions unusual_clauses
""".split()


def check(spark, name: str, folder: str) -> None:
    expected = run_reference_sql(name, folder)
    result = JOBS[PARTIAL_SQL_TO_JOB.get(name, name)](spark, folder)
    assert_same_rows(
        result.select(*expected.column_names) if name in PARTIAL_SQL_TO_JOB else result,
        expected,
    )


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def checks(spark, request) -> dict[str, Future]:
    """Run the selected checks concurrently, since query planning dominates small jobs."""
    folder = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in query_names}


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
