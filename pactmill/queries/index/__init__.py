"""Jobs that build and maintain the search index."""

from pyspark.sql import DataFrame, SparkSession

from pactmill.operators.chunks import build_chunks, split_passages
from pactmill.operators.embedding import HASHED_WORDS, Embedder
from pactmill.plans import index
from pactmill.sources.inputs import read_checked_table, read_table
from pactmill.sources.warehouse import Warehouse


def chunk_long_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned clauses into overlapping passages that are short enough to embed."""
    return split_passages(
        build_chunks(read_table(spark, data_dir, "contract_elements"))
    )


def index_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Embed every cleaned clause and store it with its document and page."""
    elements = read_checked_table(spark, data_dir, "contract_elements")
    return index.rebuild_index(elements, Warehouse(spark, target), embedder)


def index_snapshot_sync(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder = HASHED_WORDS,
) -> DataFrame:
    """Sync a copy of the index with the current clauses, reusing embeddings where possible."""
    elements = read_checked_table(spark, data_dir, "contract_elements")
    initial_index = read_checked_table(spark, data_dir, "clause_index")
    return index.sync_index(
        elements, Warehouse(spark, target), embedder, start=initial_index
    )


def index_vector_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine entries with an invalid vector, no text or no lineage, and list each problem."""
    chunks = read_checked_table(spark, data_dir, "clause_index")
    invalid_chunks = index.quarantine_invalid_chunks(chunks, Warehouse(spark, target))
    return invalid_chunks.selectExpr("chunk_id", "explode(problems) AS problem", "path")


def index_cells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Partition the index into cells of similar vectors, so that a search can prune most cells."""
    chunks = read_checked_table(spark, data_dir, "clause_index")
    partitioned_index = index.partition_index(chunks, Warehouse(spark, target))
    return partitioned_index.select("chunk_id", "cell", "squared_distance")
