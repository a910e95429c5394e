"""Tests for answer generation. All questions, sources and generator replies are synthetic."""

import re

import pytest
from pyspark import TaskContext

from pactmill.operators.answers import ChatRequest, quote_sources
from pactmill.operators.audits import audit_citations
from pactmill.plans.answers import ask
from pactmill.queries import answers
from pactmill.queries.index import index_build
from pactmill.queries.layers import contract_summary
from pactmill.sources import tables
from pactmill.sources.inputs import read_table
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.support.pdfs import make_lines_stream, make_pdf
from tests.support.tables import write_table


def test_generator_failure_records_error_and_keeps_sources(spark, odd_dir, warehouse):
    def generator(request):
        if request.query_text == "lease":
            raise ConnectionError("refused")
        return f"{request.max_tokens} {request.temperature} {request.user_prompt}"

    result = answers.answer_questions(spark, odd_dir, warehouse.location, generator)
    rows_by_id = {row.question_id: row for row in result.collect()}
    assert rows_by_id[3][1:] == ("model_error", 1, [], [], None)
    assert rows_by_id[2].answer.startswith(
        "600 0.1 Question: keep été\n\nContract excerpts:\n\n[Source"
    )
    errors_df = warehouse.read(tables.QUESTION_ANSWERS).where("error IS NOT NULL")
    assert collect_sorted_rows(errors_df, "question_id", "error") == [
        (3, "ConnectionError: refused")
    ]


def test_pdf_citation_includes_page_and_full_clause(spark, tmp_path):
    pages = [
        ["LEASE AGREEMENT", "Made between Alder (A) and Birch (B)."],
        ["1. Rent is due monthly.", "2. Either side may", "- 2 -"],
        ["terminate early."],
    ]
    content = make_pdf([make_lines_stream(lines) for lines in pages], compress=True)
    write_table(
        tmp_path, "contract_files", [{"path": "a/lease.pdf", "content": content}]
    )
    query_texts = ["Who can terminate?", "unheard", ""]
    questions = [
        {"question_id": n, "query_text": text} for n, text in enumerate(query_texts)
    ]
    write_table(tmp_path, "review_questions", questions)

    citation = 'lease.pdf, page 2, parties Alder and Birch: "2. Either side may terminate early."'
    assert collect_sorted_rows(
        answers.files_to_answers(spark, str(tmp_path)), "status", "answer"
    ) == [
        ("answered", f"1. {citation} [Source 1]\nIn all, 1 contract matches."),
        ("no_results", None),
        ("skipped", None),
    ]


def test_unnumbered_contract_citation_uses_page_of_quote(spark, tmp_path):
    pages = [
        "Section 1. 😀 Rent is payable monthly. Deposits are held in a",
        "separate account. Section 2. Notices go by\n"
        + "registered\n" * 30
        + "post or by",
        "courier. Section 3. Either side may terminate early.",
    ]
    write_table(
        tmp_path,
        "contract_files",
        [{"path": "a", "content": "\f".join(pages).encode()}],
    )
    query_texts = ["rent", "deposits", "notices", "terminate"]
    questions = [
        {"question_id": n, "query_text": text} for n, text in enumerate(query_texts)
    ]
    write_table(tmp_path, "review_questions", questions)

    result = collect_sorted_rows(
        answers.files_to_answers(spark, str(tmp_path)), "question_id", "answer"
    )
    assert [re.search(r"page (\d)", answer)[1] for _, answer in result] == [
        "1",
        "1",
        "2",
        "3",
    ]


@pytest.mark.parametrize(
    "job", [answers.answer_questions, answers.generate_model_answers]
)
@pytest.mark.parametrize("parallel_calls, tasks", [(None, 4), (2, 2)])
def test_model_calls_are_distributed_across_tasks(
    spark, small_dir, job, parallel_calls, tasks
):
    def get_partition_id(request):
        return str(TaskContext.get().partitionId())

    result = job(
        spark, small_dir, generator=get_partition_id, parallel_calls=parallel_calls
    )
    assert result.select("answer").dropna().distinct().count() == tasks


def test_ad_hoc_question_is_answered_from_warehouse(spark, odd_dir, warehouse):
    index_build(spark, odd_dir, warehouse.location)
    contract_summary(spark, odd_dir, warehouse.location)
    saved_answers = answers.answer_questions(
        spark, odd_dir, warehouse.location
    ).toArrow()
    answers.files_to_answers(spark, odd_dir, warehouse.location)
    result = ask(warehouse, "Any notice of fees?", "", num_results=1)
    assert_same_rows(
        warehouse.read(tables.QUESTION_ANSWERS).drop("error"), saved_answers
    )
    citation = '1. x.pdf, page 1, parties Alder and Birch: "Notice of FEES" [Source 1]'
    assert collect_sorted_rows(result, "question_id", "status", "answer") == [
        (1, "answered", f"{citation}\nIn all, 1 contract matches."),
        (2, "skipped", None),
    ]


def test_rerun_retries_only_failed_requests(spark, odd_dir, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def run_job(failing_query, answer):
        def generator(request):
            call_count.add(1)
            return None if request.query_text == failing_query else answer

        result = answers.generate_model_answers(
            spark, odd_dir, str(tmp_path), generator
        )
        return collect_sorted_rows(result, "request_id", "status", "answer")

    answered_rows = [(request_id, "answered", "first") for request_id in (1, 2, 8)]
    assert run_job("retried", "first") == [*answered_rows, (9, "model_error", None)]
    assert call_count.value == 4
    assert run_job(None, "second") == [*answered_rows, (9, "answered", "second")]
    assert call_count.value == 5


def test_offline_answers_pass_the_citation_audit(spark, data_dir):
    replies_df = answers.generate_model_answers(spark, data_dir).selectExpr(
        "request_id AS reply_id",
        "request_id",
        "error AS model_error",
        "array(struct(answer AS content)) AS choices",
    )
    audit_df = audit_citations(
        replies_df, read_table(spark, data_dir, "search_requests")
    )
    assert (
        audit_df.where("passed").count()
        == run_reference_sql("user_prompts", data_dir).num_rows
    )


def test_quotes_most_relevant_sentence():
    text = (
        "Rent is payable monthly. Either side may terminate early. Notices go by post."
    )
    request = ChatRequest(
        "", "", 600, 0.1, "Who may terminate?", [{"chunk_text": text}, None]
    )
    assert quote_sources(request) == (
        '1. Unnamed document: "Either side may terminate early." [Source 1]\n'
        "In all, 1 contract matches."
    )


def test_long_sources_are_quoted_within_the_token_limit():
    hits = [
        {"document_name": f"{n}.pdf", "chunk_text": "word " * 900} for n in range(10)
    ]
    answer = quote_sources(ChatRequest("", "", 600, 0.1, "word", hits))
    assert 550 < len(re.findall(r"\w+|[^\w\s]", answer)) <= 600
    assert answer.count("[Source") == 10


def test_requests_share_system_prompt_and_sampling_params(spark, odd_dir):
    prompts_df = answers.build_prompts(spark, odd_dir)
    ((system_prompt, *sampling_params),) = set(
        collect_sorted_rows(prompts_df, "system_prompt", "max_tokens", "temperature")
    )
    assert sampling_params == [600, 0.1] and "[Source N]" in system_prompt
