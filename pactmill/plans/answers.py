"""Batch question answering. Answers are persisted immediately because model calls cost money."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.operators.answers import (
    Generator,
    group_hits_by_question,
    generate_answers,
    quote_sources,
    report_answers,
)
from pactmill.operators.chunks import PASSAGE_KEY
from pactmill.operators.embedding import HASHED_WORDS, Embedder
from pactmill.operators.extraction import contract_fields, split_lines
from pactmill.operators.files import Decoder, decode_once
from pactmill.operators.prompts import served_requests
from pactmill.operators.text_search import rank_by_keywords
from pactmill.operators.vector_search import (
    DEFAULT_RESULTS,
    SOURCE_COLUMNS,
    nearest_chunks,
)
from pactmill.parallelism import tasks_for_calls
from pactmill.plans.documents import store_clause_chunks
from pactmill.plans.search import search_index
from pactmill.scale.joins import upsert
from pactmill.sources import tables
from pactmill.sources.decoders import read_any_format
from pactmill.sources.schemas import INPUT_SCHEMAS
from pactmill.sources.scratch import stage
from pactmill.sources.warehouse import Warehouse


def ask(
    warehouse: Warehouse,
    *texts: str,
    num_results: int = DEFAULT_RESULTS,
    embedder: Embedder = HASHED_WORDS,
    generator: Generator = quote_sources,
) -> DataFrame:
    """Answer ad hoc questions from a warehouse's index without modifying any table.

    Question IDs start at 1. A failed search reports the status and error from ``search_index``,
    and ``left_out`` counts the chunks that have no embedding from this embedder.
    """
    rows = [
        (question_id, text, num_results) for question_id, text in enumerate(texts, 1)
    ]
    schema = "question_id bigint, query_text string, num_results int"
    questions = warehouse.spark.createDataFrame(rows, schema)
    results = stage(
        search_index(questions, warehouse, embedder, ("path", *SOURCE_COLUMNS))
    )
    exploded = results.select(
        "question_id", F.posexplode("sources").alias("index", "source")
    )
    sources = exploded.selectExpr("question_id", "index + 1 AS source_no", "source.*")
    answers = _answer_from_sources(
        questions, sources, _read_stored_contracts(warehouse), generator, None
    )

    statuses = results.selectExpr(
        "question_id", "struct(status, error) AS search", "left_out"
    )
    overrides = {
        "status": F.expr("if(search.status = 'found', status, search.status)"),
        "error": F.coalesce("search.error", "error"),
    }
    return stage(
        answers.join(statuses, "question_id").withColumns(overrides).drop("search")
    )


def answer_from_index(
    questions: DataFrame,
    index: DataFrame,
    register: DataFrame,
    warehouse: Warehouse,
    generator: Generator = quote_sources,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Write each question's nearest chunks and generated answer, and return the answers.

    ``parallel_calls`` sets the number of tasks that call the generator concurrently.
    """
    sources = nearest_chunks(index, questions, ("path", *SOURCE_COLUMNS))
    sources = warehouse.replace(tables.QUESTION_SOURCES, sources)
    answers = _answer_from_sources(
        questions, sources, register, generator, parallel_calls
    )
    return warehouse.replace(tables.QUESTION_ANSWERS, answers)


def answer_from_files(
    questions: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    generator: Generator = quote_sources,
    parallel_calls: int | None = None,
    decoder: Decoder | None = read_any_format,
) -> DataFrame:
    """Decode files, store their clauses and answer each question from its top keyword matches."""
    documents = decode_once(files, decoder)
    chunks = store_clause_chunks(documents, warehouse)
    payload = (*SOURCE_COLUMNS, "page_starts")
    sources = rank_by_keywords(chunks, questions, payload, chunk_key=PASSAGE_KEY)
    sources = warehouse.replace(tables.FILE_SOURCES, sources)
    cited_documents = documents.join(sources, "path", "left_semi")
    contracts = split_lines(cited_documents).select("path", contract_fields())
    answers = _answer_from_sources(
        questions, sources, contracts, generator, parallel_calls
    )
    return warehouse.replace(tables.FILE_ANSWERS, answers)


def answer_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    generator: Generator = quote_sources,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Answer every logged request that was served sources, and return all stored answers.

    Reruns are incremental: the generator is only called for new or previously failed requests.
    """
    pending = served_requests(requests)
    existing = None
    if warehouse.exists(tables.REQUEST_ANSWERS):
        existing = warehouse.read(tables.REQUEST_ANSWERS)
        pending = pending.join(
            existing.where("error IS NULL"), "request_id", "left_anti"
        )
    pending = pending.repartition(parallel_calls or tasks_for_calls(pending))
    answers = generate_answers(pending, generator).selectExpr(
        "request_id",
        "query_text",
        "if(error IS NULL, 'answered', 'model_error') AS status",
        "size(hits) AS source_count",
        "answer",
        "error",
    )
    if existing is not None:
        answers = upsert(existing, stage(answers), "request_id")
    return warehouse.replace(tables.REQUEST_ANSWERS, answers)


def _answer_from_sources(
    questions: DataFrame,
    sources: DataFrame,
    register: DataFrame,
    generator: Generator,
    parallel_calls: int | None,
) -> DataFrame:
    num_partitions = parallel_calls or tasks_for_calls(questions)
    question_hits = group_hits_by_question(sources, questions, register).repartition(
        num_partitions
    )
    return report_answers(questions, generate_answers(question_hits, generator))


def _read_stored_contracts(warehouse: Warehouse) -> DataFrame:
    """Read the extracted fields from all existing per-contract tables, upserting by path."""
    columns = ["path", "extracted_fields"]
    contracts = warehouse.spark.createDataFrame(
        [], INPUT_SCHEMAS["contract_register"]
    ).select(columns)
    for table in filter(warehouse.exists, tables.CONTRACT_TABLES):
        contracts = upsert(contracts, warehouse.read(table).select(columns), "path")
    return contracts
