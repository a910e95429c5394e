"""Audit the request and reply logs for request outcomes and answer grounding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import size_or_zero
from pactmill.functions.text import ascii_lower, is_non_empty, collapse_whitespace
from pactmill.operators.prompts import explode_hits
from pactmill.scale.joins import skew_join
from pactmill.scale.ordering import drop_copies

# A reply that arrives more than five minutes after its request is not matched to it.
MAX_WAIT_MICROS = 300 * 1_000_000

# Matches search service errors indicating that the index is still being built.
_INDEX_SYNCING = "(?i)syncing|not ready|initializing"

_CITATION = r"\[Source ([0-9]{1,9})\]"
_CITED_QUOTE = rf'["“”]([^"“”]++)["“”] {_CITATION}'

_FIRST_CHOICE = "get(choices.content, 0)"


def get_request_outcomes(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each request's status and its answer or error, based on its latest reply."""
    search_failure = (
        F.when(~is_non_empty("query_text"), "skipped")
        .when(F.col("search_error").rlike(_INDEX_SYNCING), "index_syncing")
        .when(is_non_empty("search_error"), "search_error")
        .when(_hit_count() == 0, "no_results")
    )
    searches = requests.select(
        "request_id",
        search_failure.alias("status"),
        "search_error",
        _hit_count().alias("sources"),
    )
    latest_replies = (
        summarise_replies(replies)
        .groupBy("request_id")
        .agg(
            F.max(
                F.struct("replied_at", "reply_id", "failed", "answer", "model_error")
            ).alias("reply")
        )
    )
    status = F.expr("coalesce(status, if(NOT reply.failed, 'answered', 'model_error'))")
    joined = drop_copies(searches, "request_id").join(
        latest_replies, "request_id", "left"
    )
    return joined.withColumn("status", status).selectExpr(
        "request_id",
        "status",
        "if(status = 'answered', reply.answer, NULL) AS answer",
        """CASE WHEN status IN ('index_syncing', 'search_error') THEN search_error
                WHEN status = 'model_error' THEN reply.model_error END AS error""",
        "if(status IN ('model_error', 'answered'), sources, 0) AS source_count",
    )


def audit_citations(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Extract each answer's citations and check that they all refer to a retrieved source."""
    source_numbers = (
        F.regexp_extract_all("content", F.lit(_CITATION))
        .cast("array<int>")
        .alias("cited")
    )
    citations = drop_copies(
        _filter_successful_replies(replies).select(
            "reply_id", "request_id", source_numbers
        ),
        "reply_id",
    )
    source_counts = requests.groupBy("request_id").agg(
        F.max(_hit_count()).alias("source_count")
    )
    return (
        skew_join(citations, source_counts, ["request_id"], "left", profile=replies)
        .fillna(0, "source_count")
        .withColumn("valid", F.expr("filter(cited, n -> n BETWEEN 1 AND source_count)"))
        .selectExpr(
            "reply_id",
            "request_id",
            "source_count",
            "size(cited) AS citations",
            "size(cited) - size(valid) AS invalid_citations",
            "sort_array(array_distinct(valid)) AS cited_sources",
            "size(cited) > 0 AND size(cited) = size(valid) AS passed",
        )
    )


def verify_quotes(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Check that each quote appears in its cited source, normalising case and whitespace."""
    quotes = drop_copies(_filter_successful_replies(replies), "reply_id").select(
        "reply_id",
        "request_id",
        F.regexp_extract_all("content", F.lit(_CITED_QUOTE), 1).alias("quotes"),
        F.regexp_extract_all("content", F.lit(_CITED_QUOTE), 2)
        .cast("array<int>")
        .alias("cited"),
    )
    source_texts = drop_copies(
        requests.selectExpr("request_id", "hits.chunk_text AS texts"), "request_id"
    )
    joined = (
        skew_join(quotes, source_texts, ["request_id"], "left", profile=replies)
        .select("*", F.posexplode("quotes").alias("index", "quote"))
        .withColumn("source_no", F.expr("cited[index]"))
        .withColumn("source", F.expr("get(texts, source_no - 1)"))
        .withColumn("verbatim", F.contains("source", "quote"))
        # Most quotes match verbatim, so only normalise the source for those that do not.
        .withColumn(
            "spaced_source",
            F.when(~F.col("verbatim"), collapse_whitespace(F.col("source"))),
        )
        .withColumn("spaced_quote", collapse_whitespace(F.col("quote")))
    )
    is_grounded = F.col("verbatim") | ascii_lower("spaced_source").contains(
        ascii_lower("spaced_quote")
    )
    verdict = (
        F.when(~F.col("source_no").between(1, size_or_zero("texts")), "no_source")
        .when(is_grounded, "grounded")
        .otherwise("not_found")
    )
    return joined.withColumn("verdict", verdict).selectExpr(
        "reply_id", "index + 1 AS quote_no", "source_no", "quote", "verdict"
    )


def check_source_freshness(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Compare each served source with the index and label it ``current``, ``changed`` or ``gone``.

    Texts are compared by SHA-256 digest to avoid shuffling them.
    """
    page_keys = ["document_name", "page_id"]
    digest = F.unhex(F.sha2("chunk_text", 256)).alias("digest")
    hits = explode_hits(requests).select("request_id", "source_no", *page_keys, digest)
    indexed_digests = (
        index.select(*page_keys, digest).distinct().withColumn("same_text", F.lit(True))
    )
    indexed_pages = (
        index.select(*page_keys).distinct().withColumn("same_page", F.lit(True))
    )

    compared = drop_copies(hits, "request_id", "source_no")
    compared = skew_join(
        compared, indexed_digests, [*page_keys, "digest"], "left", profile=hits
    )
    compared = skew_join(compared, indexed_pages, page_keys, "left", profile=hits)
    state = F.when(F.col("same_text"), "current").when(F.col("same_page"), "changed")
    return compared.select(
        "request_id", "source_no", *page_keys, state.otherwise("gone").alias("state")
    )


def summarise_requests(requests: DataFrame) -> DataFrame:
    """Select each request's question and the distinct names of its source documents."""
    names = F.sort_array(F.array_distinct(F.array_compact("hits.document_name")))
    documents = F.coalesce(names, F.array()).alias("source_documents")
    return requests.select("request_id", "asked_at", "query_text", documents)


def summarise_replies(replies: DataFrame) -> DataFrame:
    """Derive each reply's ``failed`` flag and, if it succeeded, its ``answer``."""
    failed = F.isnotnull("model_error") | (size_or_zero("choices.content") == 0)
    answer = F.when(~failed, F.expr(_FIRST_CHOICE)).alias("answer")
    return replies.select(
        "reply_id",
        "request_id",
        "replied_at",
        failed.alias("failed"),
        answer,
        "model_error",
    )


def join_replies_to_requests(replies: DataFrame, requests: DataFrame) -> DataFrame:
    """Join summarised, deduplicated replies to their requests within ``MAX_WAIT_MICROS``."""
    wait_micros = F.unix_micros("replied_at") - F.unix_micros("asked_at")
    return (
        replies.join(requests, "request_id")
        .where(wait_micros.between(0, MAX_WAIT_MICROS))
        .select(
            "reply_id",
            "request_id",
            "query_text",
            "failed",
            "answer",
            "source_documents",
            wait_micros.alias("wait_micros"),
        )
    )


def _filter_successful_replies(replies: DataFrame) -> DataFrame:
    """Keep replies with no error and a non-null first choice, which is added as ``content``."""
    successful = replies.where("model_error IS NULL").withColumn(
        "content", F.expr(_FIRST_CHOICE)
    )
    return successful.where("content IS NOT NULL")


def _hit_count() -> Column:
    """Count hits using one small field, so nested column pruning can skip their texts."""
    return size_or_zero("hits.page_id")
