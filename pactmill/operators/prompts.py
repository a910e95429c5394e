"""Build LLM chat requests and user-facing citation lists from retrieved sources.

Both number the sources from 1 in retrieval order, so a ``[Source N]`` in an answer refers to
the same clause in the citation list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import size_or_zero
from pactmill.functions.scores import distance_to_similarity
from pactmill.functions.text import is_non_empty, format_percent
from pactmill.scale.ordering import drop_copies

# Token limit and sampling temperature for every answer.
MAX_TOKENS = 600
TEMPERATURE = 0.1

SYSTEM_PROMPT = (
    "You answer questions about a contract portfolio from the excerpts supplied with each "
    "question. Use only those excerpts and nothing you know from elsewhere. Write a numbered list "
    "with one entry per contract. In each entry, name the document, the parties and the clause "
    "that bears on the question, quote its key wording exactly, and cite it as [Source N] "
    "directly afterwards. Close with one sentence that says how many contracts matched. If "
    "nothing in the excerpts answers the question, say so plainly."
)

# Templates for an excerpt, the divider between excerpts and the user message.
_EXCERPT = "[Source %s: %s, Page %s, %s]\n%s"
_DIVIDER = "\n\n---\n\n"
_USER_PROMPT = "Question: %s\n\nContract excerpts:\n\n%s"
_MISSING_PLACEHOLDER = "None"


def served_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated requests with a non-empty query, at least one hit and no search error."""
    is_served = (
        is_non_empty("query_text")
        & ~is_non_empty("search_error")
        & (size_or_zero("hits") > 0)
    )
    served = requests.where(is_served).select("request_id", "query_text", "hits")
    return drop_copies(served, "request_id")


def with_chat_request(search_results: DataFrame) -> DataFrame:
    """Add the labelled ``context``, both prompts and the sampling settings to rows with hits."""

    def format_excerpt(hit: Column, index: Column) -> Column:
        fields = ("document_name", "page_id", "element_type", "chunk_text")
        values = [
            F.coalesce(hit[name].cast("string"), F.lit(_MISSING_PLACEHOLDER))
            for name in fields
        ]
        return _format_template(_EXCERPT, (index + 1).cast("string"), *values)

    context = F.array_join(F.transform("hits", format_excerpt), _DIVIDER)
    return search_results.withColumn("context", context).withColumns(
        {
            "user_prompt": _format_template(
                _USER_PROMPT, F.col("query_text"), F.col("context")
            ),
            "system_prompt": F.lit(SYSTEM_PROMPT),
            "max_tokens": F.lit(MAX_TOKENS),
            "temperature": F.lit(TEMPERATURE),
        }
    )


def explode_hits(requests: DataFrame) -> DataFrame:
    """Return one row per hit, with ``request_id``, ``source_no`` and the hit's fields."""
    hits = requests.select("request_id", F.posexplode("hits").alias("index", "hit"))
    return hits.selectExpr("request_id", "index + 1 AS source_no", "hit.*")


def list_citations(search_results: DataFrame) -> DataFrame:
    """List the sources of each search, with similarity and confidence formatted as percentages."""
    similarity = F.col("similarity")
    sources = explode_hits(search_results).withColumn(
        "similarity", distance_to_similarity(F.col("distance"))
    )
    return sources.select(
        "request_id",
        "source_no",
        "document_name",
        "page_id",
        "element_type",
        "chunk_text",
        "similarity",
        format_percent(similarity, 0).alias("similarity_short"),
        format_percent(similarity, 1).alias("similarity_pct"),
        format_percent(F.col("confidence_score"), 1).alias("confidence_pct"),
    )


def _format_template(template: str, *values: Column) -> Column:
    """Substitute a value for each ``%s``. ``concat`` avoids ``format_string``'s transcoding."""
    first, *rest = map(F.lit, template.split("%s"))
    return F.concat(
        first, *(part for pair in zip(values, rest, strict=True) for part in pair)
    )
