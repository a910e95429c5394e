"""Readers for corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactmill.scale.joins import estimate_source_bytes
from pactmill.sources.schemas import SchemaMismatch

REQUIRED_COLUMNS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}

# A single file in this size range is worth repartitioning: it is expensive to process but usually
# has one row group, so only one task reads it.
_ONE_ROW_GROUP_BYTES = range(4 << 20, 128 << 20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table, raising ``SchemaMismatch`` if a required column is missing."""
    df, required = (
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        REQUIRED_COLUMNS[name],
    )
    if missing := [column for column in required if column not in df.columns]:
        raise SchemaMismatch(f"{name} lacks {', '.join(missing)}")
    if estimate_source_bytes(df) in _ONE_ROW_GROUP_BYTES and len(df.inputFiles()) == 1:
        df = df.repartition(spark.sparkContext.defaultParallelism)
    return df.withColumns(
        {column: df[column].cast(required[column]) for column in required}
    )


def input_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a digest that changes when a file in these tables is added, removed or rewritten."""
    paths = [f"{data_dir}/{name}.parquet" for name in names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.lower(F.hex(digest))).first()[0]
