"""Generate cited answers with a caller-supplied language model or an offline extractive default."""

import re
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import size_or_zero
from pactmill.functions.guarded import safe_call
from pactmill.functions.text import is_non_empty
from pactmill.operators.prompts import with_chat_request
from pactmill.operators.vector_search import SOURCE_COLUMNS
from pactmill.scale.joins import null_safe_join, skew_join

_PARTY_COLUMNS = ("party_1_name", "party_2_name")
_SENTENCE_BREAK = re.compile(r"(?<=[a-z]{4}[.!?])\s+(?=[A-Z])|[\r\n]+")
_TOKEN = re.compile(r"\w+|[^\w\s]")


class ChatRequest(NamedTuple):
    """The generator input for a single question.

    A chat model needs only the first four fields. ``hits`` holds the numbered sources used in the
    prompt, for generators that need them as structured data.
    """

    system_prompt: str
    user_prompt: str
    max_tokens: int
    temperature: float
    query_text: str
    hits: list[dict[str, Any]]


# Runs on the executors and returns the answer, or raises.
Generator = Callable[[ChatRequest], str]


def quote_sources(request: ChatRequest) -> str:
    """Generate an answer offline by quoting the most relevant sentence for each contract.

    The answer is purely extractive. Words and punctuation marks count as tokens, and quotes are
    truncated to fit the token limit.
    """
    first_per_contract: dict[str | None, tuple[int, dict[str, Any]]] = {}
    for source_no, hit in enumerate(request.hits, 1):
        hit = hit or {}
        first_per_contract.setdefault(
            hit.get("path", hit.get("document_name")), (source_no, hit)
        )

    count = len(first_per_contract)
    summary = (
        f"In all, {count} {'contract matches' if count == 1 else 'contracts match'}."
    )
    tokens_per_entry = (request.max_tokens - len(_TOKEN.findall(summary))) // count
    query_tokens = set(_TOKEN.findall(request.query_text.lower()))
    entries = []
    for entry_no, (source_no, hit) in enumerate(first_per_contract.values(), 1):
        text = hit.get("chunk_text") or ""
        citation = f"[Source {source_no}]"
        quote_budget = tokens_per_entry - len(
            _TOKEN.findall(f'{entry_no}. {_describe_hit(hit, 0)}: "" {citation}')
        )
        quote = _select_best_quote(text, query_tokens, max(quote_budget, 1))
        prefix = f"{entry_no}. {_describe_hit(hit, text.find(quote))}"
        entries.append(
            f'{prefix}: "{quote}" {citation}' if quote else f"{prefix} {citation}"
        )
    return "\n".join([*entries, summary])


def generate_answers(
    search_results: DataFrame, generator: Generator = quote_sources
) -> DataFrame:
    """Add an ``answer`` or an ``error`` to each row of ``query_text`` and non-empty ``hits``.

    Each task calls the generator for one question at a time, so the number of partitions bounds
    the number of concurrent calls.
    """
    outcome = safe_call(
        lambda *fields: generator(ChatRequest(*fields)), "string", *ChatRequest._fields
    )
    return (
        with_chat_request(search_results)
        .withColumn("outcome", outcome)
        .selectExpr(
            *search_results.columns, "outcome.result AS answer", "outcome.error"
        )
    )


def group_hits_by_question(
    sources: DataFrame, questions: DataFrame, register: DataFrame
) -> DataFrame:
    """Return one row per question with up to ten ordered ``hits``, enriched with party names."""
    cited_contracts = null_safe_join(
        register, sources.select("path").distinct(), ["path"], "left_semi"
    )
    parties = cited_contracts.select(
        "path", *(f"extracted_fields.{name}" for name in _PARTY_COLUMNS)
    )
    page_columns = ["page_starts"] if "page_starts" in sources.columns else []
    hit = F.struct("source_no", "path", *SOURCE_COLUMNS, *page_columns, *_PARTY_COLUMNS)
    return (
        skew_join(sources, parties, ["path"], "left")
        .groupBy("question_id")
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
        .join(questions.select("question_id", "query_text"), "question_id")
    )


def report_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return every question with its status and, if answered, the top source per contract.

    A question whose generator failed has the status ``model_error`` and keeps its source count.
    """
    status = (
        F.when(~is_non_empty("query_text"), "skipped")
        .when(F.isnull("hits"), "no_results")
        .when(F.isnotnull("error"), "model_error")
        .otherwise("answered")
    )
    first_per_path = (
        "filter(hits, hit -> array_position(hits.path, hit.path) = hit.source_no)"
    )

    def get_cited_values(field: str) -> Column:
        return F.expr(f"if(answer IS NULL, array(), {first_per_path}.{field})")

    queries = questions.select("question_id", "query_text")
    return queries.join(answers.drop("query_text"), "question_id", "left").select(
        "question_id",
        status.alias("status"),
        size_or_zero("hits").alias("source_count"),
        get_cited_values("source_no").alias("cited_sources"),
        get_cited_values("path").alias("cited_paths"),
        "answer",
        "error",
    )


def _describe_hit(hit: dict[str, Any], offset: int) -> str:
    """Format a hit's document name, the page containing ``offset`` and its parties, where known."""
    parts = [hit.get("document_name") or "Unnamed document"]
    if hit.get("page_id") is not None:
        preceding_starts = [
            page for page in hit.get("page_starts") or [] if page["offset"] <= offset
        ]
        parts.append(f"page {[hit, *preceding_starts][-1]['page_id']}")
    if parties := [hit[name] for name in _PARTY_COLUMNS if hit.get(name)]:
        parts.append(
            f"{'parties' if len(parties) > 1 else 'party'} {' and '.join(parties)}"
        )
    return ", ".join(parts)


def _select_best_quote(text: str, query_tokens: set[str], max_tokens: int) -> str:
    """Return the sentence with the highest query token overlap, weighted by token length."""

    def score_sentence(sentence: str) -> tuple[int, int]:
        return sum(
            map(len, query_tokens.intersection(_TOKEN.findall(sentence.lower())))
        ), len(sentence)

    sentence = max(map(str.strip, _SENTENCE_BREAK.split(text)), key=score_sentence)
    tokens = list(_TOKEN.finditer(sentence))[:max_tokens]
    return sentence[: tokens[-1].end()] if tokens else ""
