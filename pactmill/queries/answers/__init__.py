"""Jobs that build prompts, generate answers with citations and audit past answers."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators import audits, prompts
from pactmill.operators.answers import Generator, quote_sources
from pactmill.plans.answers import answer_from_files, answer_from_index, answer_requests
from pactmill.sources.inputs import read_checked_table, read_table
from pactmill.sources.warehouse import Warehouse


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    generator: Generator = quote_sources,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Answer the review questions with one numbered, quoted and cited entry per contract."""
    answers = answer_from_index(
        read_checked_table(spark, data_dir, "review_questions"),
        read_checked_table(spark, data_dir, "clause_index"),
        read_checked_table(spark, data_dir, "contract_register"),
        Warehouse(spark, target),
        generator,
        parallel_calls,
    )
    return answers.drop("error")


def files_to_answers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    generator: Generator = quote_sources,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Answer the review questions directly from uploaded PDF and text files, citing pages."""
    questions = read_checked_table(spark, data_dir, "review_questions")
    files = read_checked_table(spark, data_dir, "contract_files")
    return answer_from_files(
        questions, files, Warehouse(spark, target), generator, parallel_calls
    )


def generate_model_answers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    generator: Generator = quote_sources,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Generate an answer for each successful search, recording generator errors per request."""
    requests = read_checked_table(spark, data_dir, "search_requests")
    return answer_requests(
        requests, Warehouse(spark, target), generator, parallel_calls
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled context and chat request for each successful search."""
    served = prompts.served_requests(_read_requests(spark, data_dir))
    return prompts.with_chat_request(served).drop("query_text", "hits")


def format_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the sources of each successful search as a numbered citation list."""
    return prompts.list_citations(
        prompts.served_requests(_read_requests(spark, data_dir))
    )


def answer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome: skipped, search failure, model failure, empty or answered."""
    return audits.get_request_outcomes(
        _read_requests(spark, data_dir), _read_replies(spark, data_dir)
    )


def citation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each answer has citations and cites only sources that its search returned."""
    return audits.audit_citations(
        _read_replies(spark, data_dir), _read_requests(spark, data_dir)
    )


def quote_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each phrase quoted in an answer appears in the cited clause."""
    return audits.verify_quotes(
        _read_replies(spark, data_dir), _read_requests(spark, data_dir)
    )


def stale_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source of a past answer is still in the index and unchanged."""
    index = read_table(spark, data_dir, "clause_index")
    return audits.check_source_freshness(_read_requests(spark, data_dir), index)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")
