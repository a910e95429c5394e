"""Check the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from pactmill.__main__ import get_available_jobs

JOBS = get_available_jobs()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "clause_coverage",
        "contracts_by_law",
        "filter_contracts",
        "filter_match_counts",
        "filtered_search",
        "hybrid_search",
        "question_match_counts",
        "similar_clauses",
    ],
)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


@pytest.mark.parametrize("name", ["review_queue", "semantic_search", "unusual_clauses"])
def test_top_k_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name, unread",
    [
        ("answer_status", "chunk_text"),
        ("contracts_by_law", "party_1_name"),
        ("keyword_search", "embedding"),
        ("layer_reconciliation", "content"),
        ("page_gaps", "content_text"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, unread):
    schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)


def test_text_is_lowercased_once_for_all_rules(plan_of):
    assert plan_of("clause_coverage").count("translate(") == 1
