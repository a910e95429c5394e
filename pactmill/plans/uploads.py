"""Upsert new and amended files into the stored portfolio, so that no superseded clause is cited."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.operators.chunks import CHUNK_COLUMNS, as_chunks
from pactmill.operators.cleaning import clean_elements
from pactmill.operators.embedding import HASHED_WORDS, Embedder, embed_text
from pactmill.operators.extraction import as_contract_elements, split_elements
from pactmill.operators.files import Decoder, decode_once, files_without_clauses
from pactmill.operators.indexing import as_entries, searchable
from pactmill.operators.insights import (
    REGISTER_COLUMNS,
    flatten_register,
    summarise_contracts,
)
from pactmill.operators.stored_index import read_clause_entries
from pactmill.scale.joins import null_safe_join
from pactmill.sources import tables
from pactmill.sources.decoders import read_any_format
from pactmill.sources.scratch import stage
from pactmill.sources.warehouse import Warehouse


class Portfolio(NamedTuple):
    """The three tables that hold contract data. Each identifies a contract by ``path``."""

    silver: DataFrame
    register: DataFrame
    index: DataFrame


def apply_uploads(
    files: DataFrame,
    initial: Portfolio,
    warehouse: Warehouse,
    decoder: Decoder | None = read_any_format,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Upsert each file that has clauses, replacing all stored rows for its path.

    Missing tables are seeded from ``initial``. Each table is replaced atomically, so none ever
    mixes two versions of a contract, and an interrupted run can be completed by rerunning it.
    Returns the current state of each path and its ``action`` relative to ``initial``.
    """
    documents = decode_once(files, decoder)
    elements = stage(as_contract_elements(split_elements(documents)))
    silver = clean_elements(elements)
    contracts = stage(summarise_contracts(silver).select(*REGISTER_COLUMNS))
    entries = read_clause_entries(
        warehouse, embedder.model_id, as_entries(initial.index)
    )
    chunks = _embed_changed_chunks(as_chunks(elements), entries, embedder)

    def upsert_by_path(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
        unchanged = null_safe_join(
            stored, contracts.select("path"), ["path"], "left_anti"
        )
        return unchanged.unionByName(uploaded)

    stored_silver = warehouse.read(tables.SILVER_ELEMENTS, initial.silver)
    stored_register = warehouse.read(tables.CONTRACT_REGISTER, initial.register)
    *updated, rejected = warehouse.replace_all(
        {
            tables.SILVER_ELEMENTS: upsert_by_path(stored_silver, silver),
            tables.CONTRACT_REGISTER: upsert_by_path(
                stored_register.select(*REGISTER_COLUMNS), contracts
            ),
            tables.CLAUSE_INDEX: upsert_by_path(entries, chunks),
            tables.REJECTED_UPLOADS: files_without_clauses(documents, contracts),
        }
    )
    return _build_upload_report(initial, Portfolio(*updated), contracts, rejected)


def _embed_changed_chunks(
    chunks: DataFrame, entries: DataFrame, embedder: Embedder
) -> DataFrame:
    """Convert chunks to index entries, reusing the stored embeddings of unchanged chunks."""
    stored = searchable(entries.where("embedding_error IS NULL"), embedder.model_id)
    unchanged = null_safe_join(stored, chunks, CHUNK_COLUMNS, "left_semi")
    to_embed = chunks.join(unchanged, "chunk_id", "left_anti")
    return as_entries(unchanged).union(
        as_entries(embed_text(to_embed, embedder=embedder))
    )


def _build_upload_report(
    initial: Portfolio, updated: Portfolio, uploaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    sources = {
        "silver_rows": updated.silver,
        "index_chunks": updated.index.where("NOT deleted"),
        "registered": updated.register,
        "old_rows": initial.silver.select("path").union(
            initial.register.select("path")
        ),
        "old_chunks": initial.index,
        "uploaded": uploaded,
        "rejected": rejected,
    }
    tagged = (
        df.select("path", F.lit(name).alias("origin")) for name, df in sources.items()
    )
    counts = (
        reduce(DataFrame.union, tagged)
        .groupBy("path")
        .agg(*(F.count_if(F.col("origin") == name).alias(name) for name in sources))
    )
    register = flatten_register(updated.register).drop("filename")
    nonzero_counts = counts.where(
        "silver_rows + index_chunks + registered + rejected > 0"
    )
    return nonzero_counts.join(register, "path", "left").selectExpr(
        "path",
        """CASE WHEN rejected > 0 THEN 'rejected' WHEN uploaded = 0 THEN 'kept'
                WHEN old_rows + old_chunks > 0 THEN 'replaced' ELSE 'added' END AS action""",
        "silver_rows",
        "index_chunks",
        "if(uploaded > 0, old_chunks, 0) AS retired_chunks",
        *register.drop("path").columns,
    )
