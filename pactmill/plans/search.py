"""Embed question text and search the index stored in the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.text import is_non_empty
from pactmill.functions.vectors import is_valid_vector
from pactmill.operators.embedding import HASHED_WORDS, Embedder, embed_text
from pactmill.operators.indexing import as_entries, searchable
from pactmill.operators.stored_index import read_index
from pactmill.operators.vector_search import SOURCE_COLUMNS, nearest_chunks
from pactmill.scale.totals import ObservedTotals
from pactmill.sources.schemas import INPUT_SCHEMAS
from pactmill.sources.scratch import stage
from pactmill.sources.warehouse import Warehouse


def search_index(
    questions: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder = HASHED_WORDS,
    payload: tuple[str, ...] = SOURCE_COLUMNS,
) -> DataFrame:
    """Return each question's nearest ``sources``, or a ``status`` explaining why it has none.

    The status is ``skipped`` for empty text, ``index_syncing`` until an index has been written,
    ``search_error`` (with the ``error``) if embedding the question fails, and otherwise ``found``
    or ``no_results``. ``left_out`` counts how many of the ``index_chunks`` are unsearchable
    because they have no valid embedding from this model. The warehouse is not modified.
    """
    index = read_index(warehouse, embedder.model_id)
    is_syncing = index is None
    if is_syncing:
        index = as_entries(
            warehouse.spark.createDataFrame([], INPUT_SCHEMAS["clause_index"])
        )
    is_searchable = (F.col("model_id") == embedder.model_id) & is_valid_vector(
        "embedding", embedder.dimension
    )
    observed = ObservedTotals(index, F.count("*"), F.count_if(~is_searchable))

    normalised = questions.selectExpr(
        "question_id", "nullif(query_text, '') query_text", "num_results"
    )
    embedded = stage(embed_text(normalised, "query_text", embedder))
    hits = nearest_chunks(
        searchable(observed.rows, embedder.model_id),
        embedded,
        payload,
        dimension=embedder.dimension,
    )
    ranked_source = F.struct(
        "source_no", F.struct("chunk_id", *payload, "distance").alias("source")
    )
    sources_by_question = hits.groupBy("question_id").agg(
        F.sort_array(F.collect_list(ranked_source))["source"].alias("sources")
    )
    results = stage(embedded.join(sources_by_question, "question_id", "left"))
    num_chunks, num_excluded = observed.get()
    status = (
        F.when(~is_non_empty("query_text"), "skipped")
        .when(F.lit(is_syncing), "index_syncing")
        .when(F.isnotnull("embedding_error"), "search_error")
        .when(F.isnull("sources"), "no_results")
        .otherwise("found")
    )
    return results.select(
        "question_id",
        status.alias("status"),
        "model_id",
        F.col("embedding").alias("query_embedding"),
        F.coalesce("sources", F.array()).alias("sources"),
        F.lit(num_chunks).cast("bigint").alias("index_chunks"),
        F.lit(num_excluded).cast("bigint").alias("left_out"),
        F.col("embedding_error").alias("error"),
    )
