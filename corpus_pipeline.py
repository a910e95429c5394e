"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns.

If ``target`` is set, each stage's output is persisted there, and a rerun on the same input files
resumes after the last completed stage. Otherwise, outputs are scoped to the session.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactmill.__main__ import run_job
from pactmill.llm import bpe, decontamination, quality, secret_scan, simhash
from pactmill.llm.tables import input_version, read_corpus_table
from pactmill.sources.catalog import TableSpec
from pactmill.sources.scratch import stage
from pactmill.sources.warehouse import Warehouse


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop low-quality, null and blank texts."""
    return quality.drop_low_quality(docs, quality.train_quality_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ``benchmark`` passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted rows only."""
    redacted = docs.select(
        F.struct("*").alias("row"), secret_scan.redacted("text").alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", F.coalesce(redacted_length, "row.n_chars"))
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs per row (none for null text), with checksums of the IDs and decoded text."""
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    *_, encoded = _iter_stage_dataframes(spark, sf_dir, target)
    return encoded


def fates(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Return the ``dropped_by`` stage for each ``doc_id``, or null if any of its rows was kept."""
    stage_doc_ids = [
        docs.select("doc_id", F.lit(stages_passed).alias("passed"))
        for stages_passed, docs in enumerate(
            _iter_stage_dataframes(spark, sf_dir, target)
        )
    ]
    dropped_by = F.get(F.lit([name for name, _ in STAGES]), F.max("passed"))
    return (
        reduce(DataFrame.union, stage_doc_ids)
        .groupBy("doc_id")
        .agg(dropped_by.alias("dropped_by"))
    )


def _iter_stage_dataframes(
    spark: SparkSession, sf_dir: str, target: str | None
) -> Iterator[DataFrame]:
    docs = read_corpus_table(spark, sf_dir, "documents")
    warehouse = None
    if target:
        version = input_version(spark, sf_dir, "documents", "benchmark")
        warehouse = Warehouse(spark, f"{target}/input_{version}")
    yield docs
    for name, apply_stage in STAGES:
        output_table = TableSpec(
            f"after_{name}", "silver", f"What the corpus stage {name} passed on"
        )
        if warehouse is None:
            docs = stage(apply_stage(spark, docs, sf_dir))
        elif warehouse.exists(output_table):
            docs = warehouse.read(output_table)
        else:
            docs = warehouse.replace(output_table, apply_stage(spark, docs, sf_dir))
        yield docs


if __name__ == "__main__":
    run_job({"run": run, "fates": fates}, "corpus_pipeline")
