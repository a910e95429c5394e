"""Validate the search index and compute incremental updates to it.

A stored entry is a chunk with its ``embedding``, ``model_id`` and any ``embedding_error``, the
``committed_at`` and ``last_change_id`` of its latest change, and a ``deleted`` flag.
Deleted chunks remain as tombstones, so that a late-arriving older change cannot restore them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import all_of, holds, evaluate_once
from pactmill.functions.text import base_name, has_content, is_non_empty
from pactmill.functions.vectors import (
    DIMENSION,
    is_valid_vector,
    norm,
    vector_validation_error,
)
from pactmill.operators.chunks import CHUNK_COLUMNS, LINEAGE_COLUMNS, as_chunks
from pactmill.operators.embedding import Embedder, embed_text
from pactmill.parallelism import tasks_for_sorting
from pactmill.scale.joins import repartitioned_join
from pactmill.scale.ordering import drop_copies, deduplicate_within_batches

# Model ID for vectors imported with an index rather than generated by this pipeline.
IMPORTED_MODEL = "imported"

CHANGE_TYPES = ("insert", "update", "delete")

_UNIT_TOLERANCE = 0.01

_ENTRY_DEFAULTS = {
    "embedding": "CAST(NULL AS array<float>)",
    "model_id": f"'{IMPORTED_MODEL}'",
    "embedding_error": "CAST(NULL AS string)",
    "committed_at": "CAST(NULL AS timestamp)",
    "last_change_id": "CAST(NULL AS bigint)",
    "deleted": "false",
}


def as_entries(chunks: DataFrame) -> DataFrame:
    """Convert chunks to the index entry schema, filling missing columns with defaults."""
    extra_columns = [
        name if name in chunks.columns else f"{default} AS {name}"
        for name, default in _ENTRY_DEFAULTS.items()
    ]
    return chunks.selectExpr(*CHUNK_COLUMNS, *extra_columns)


def is_searchable(model_id: str) -> Column:
    """Check whether an entry is active and was embedded by ``model_id``. Never null."""
    return F.col("deleted").eqNullSafe(False) & F.col("model_id").eqNullSafe(model_id)


def searchable(entries: DataFrame, model_id: str) -> DataFrame:
    """Return one model's active chunks. Vectors from different models must never be compared."""
    return entries.where(is_searchable(model_id)).select(
        *CHUNK_COLUMNS, "embedding", "model_id"
    )


def find_invalid_entries(index: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return chunks with an invalid vector, text or lineage, each with its list of ``problems``."""
    norm_error = F.when(F.abs(norm("embedding") - 1) > _UNIT_TOLERANCE, "not_unit")
    problems = F.array(
        F.coalesce(vector_validation_error("embedding", dimension), norm_error),
        F.when(~has_content("chunk_text"), "no_text"),
        F.when(~is_non_empty("document_name") | F.isnull("page_id"), "no_lineage"),
    )
    return index.withColumn("problems", evaluate_once(F.array_compact(problems))).where(
        "size(problems) > 0"
    )


def plan_sync(
    elements: DataFrame, entries: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Determine the ``action`` for each out-of-sync chunk: delete, insert, reembed or update.

    Texts are reduced to a digest and vectors to a flag before the join, so neither is shuffled.
    Vectors generated by this pipeline were validated on creation, whatever their model's
    dimension. ``num_partitions`` is derived from the row count by default.
    """
    num_partitions = num_partitions or tasks_for_sorting(elements, entries)
    details = F.struct(
        F.unhex(F.sha2("chunk_text", 256)).alias("digest"), *LINEAGE_COLUMNS
    )
    is_imported = F.col("model_id") == IMPORTED_MODEL
    is_valid = F.when(is_imported, is_valid_vector("embedding")).otherwise(
        F.isnull("embedding_error")
    )
    source = deduplicate_within_batches(
        as_chunks(elements).select("chunk_id", details.alias("new")), "chunk_id"
    )
    source = drop_copies(source.repartition(num_partitions, "chunk_id"), "chunk_id")
    active = entries.where("NOT deleted")
    target = active.select("chunk_id", details.alias("old"), is_valid.alias("sound"))
    target = target.repartition(num_partitions, "chunk_id")
    same_lineage = all_of(
        F.equal_null(f"new.{name}", f"old.{name}") for name in LINEAGE_COLUMNS
    )
    action = (
        F.when(F.isnull("new"), "delete")
        .when(F.isnull("old"), "insert")
        .when(~F.equal_null("new.digest", "old.digest") | ~F.col("sound"), "reembed")
        .when(~same_lineage, "update")
    )
    lineage = F.when(action == "update", F.col("new").dropFields("digest")).alias(
        "lineage"
    )
    plan = source.join(target, "chunk_id", "full").select(
        "chunk_id", action.alias("action"), lineage
    )
    return plan.where("action IS NOT NULL")


def apply_plan(
    plan: DataFrame,
    elements: DataFrame,
    entries: DataFrame,
    embedder: Embedder,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply a sync plan to the entries. Only insert and reembed actions call the embedder."""
    num_partitions = num_partitions or tasks_for_sorting(elements, entries)
    needs_embedding = F.col("action").isin("insert", "reembed")
    ids_to_embed = plan.where(needs_embedding).select("chunk_id")
    source_chunks = deduplicate_within_batches(as_chunks(elements), "chunk_id")
    chunks = repartitioned_join(
        source_chunks, ids_to_embed, "chunk_id", "inner", num_partitions
    )
    chunks = drop_copies(chunks.repartition(num_partitions, "chunk_id"), "chunk_id")
    updates = {
        name: F.expr(f"if(action = 'update', lineage.{name}, {name})")
        for name in LINEAGE_COLUMNS
    }
    updates["deleted"] = F.expr("deleted OR action <=> 'delete'")
    with_actions = repartitioned_join(entries, plan, "chunk_id", "left", num_partitions)
    retained = with_actions.where(~holds(needs_embedding)).withColumns(updates)
    return as_entries(retained).union(as_entries(embed_text(chunks, embedder=embedder)))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Reduce a change feed to the latest state of each ``chunk_id``, including deletes.

    The feed must have an ``arrival`` sequence number. Duplicate changes keep the earliest one.
    """
    value_columns = (
        "path",
        "page_id",
        "element_type",
        "confidence_score",
        "chunk_text",
    )
    negated_arrival = (-F.col("arrival")).alias("earliness")
    change = F.struct(
        "committed_at", "change_id", negated_arrival, "change_type", *value_columns
    )
    latest = (
        changes.where(F.col("change_type").isin(*CHANGE_TYPES))
        .groupBy("chunk_id")
        .agg(F.max(change).alias("change"))
        .select("chunk_id", "change.*")
    )
    return latest.withColumn("document_name", base_name("path")).selectExpr(
        *CHUNK_COLUMNS,
        "committed_at",
        "change_id AS last_change_id",
        "change_type = 'delete' AS deleted",
        "-earliness AS arrival",
    )


def entries_for_changes(
    latest: DataFrame, entries: DataFrame, embedder: Embedder
) -> DataFrame:
    """Build the entries to upsert for ``latest_changes`` rows newer than the stored state.

    The existing embedding is reused when a chunk's text is unchanged.
    """
    affected = entries.join(latest, "chunk_id", "left_semi")
    joined = latest.join(
        affected.select("chunk_id", F.struct("*").alias("old")), "chunk_id", "left"
    )
    newer = joined.where(
        "old.committed_at IS NULL OR "
        "(committed_at, last_change_id) > (old.committed_at, old.last_change_id)"
    )
    is_active = ~F.col("deleted")
    can_reuse = is_active & holds(
        F.expr("chunk_text = old.chunk_text AND old.embedding IS NOT NULL")
    )
    pending = newer.withColumn(
        "new_text", F.when(is_active & ~can_reuse, F.col("chunk_text"))
    )
    vector_columns = {
        name: F.when(can_reuse, F.col(f"old.{name}")).otherwise(F.col(name))
        for name in ("embedding", "model_id")
    }
    return as_entries(
        embed_text(pending, "new_text", embedder).withColumns(vector_columns)
    )


def compare_with_original(entries: DataFrame, original: DataFrame) -> DataFrame:
    """Return active chunks, flagging those whose text is new or differs from the original index.

    Chunks added to the entries by other jobs are excluded.
    """
    active = entries.where("NOT deleted").select(*CHUNK_COLUMNS, "last_change_id")
    before = original.selectExpr("chunk_id", "struct(chunk_text) AS before")
    text_changed = F.expr("before IS NULL OR NOT before.chunk_text <=> chunk_text")
    compared = active.join(before, "chunk_id", "left").withColumn(
        "text_changed", text_changed
    )
    return compared.where("before IS NOT NULL OR last_change_id IS NOT NULL").drop(
        "before"
    )
