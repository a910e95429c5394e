"""Predefined jobs that each apply one corpus operator to a stored table.

Each job takes a Spark session and ``data_dir`` and returns a DataFrame. Large outputs, such as
token ids and deduplicated bytes, are summarised as counts and checksums; call the operator directly
for the full output. A job's accompanying ``.sql`` file holds the DuckDB reference query for tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactmill.llm import bpe, quality, secret_scan, sharding
from pactmill.llm.batches import to_utf8_bytes
from pactmill.llm.decontamination import contamination_report
from pactmill.llm.html_extraction import extract_main_text
from pactmill.llm.order_minhash import fingerprint_documents, signature_to_hex
from pactmill.llm.page_labels import label_pages
from pactmill.llm.simhash import group_near_duplicates
from pactmill.llm.substring_dedup import remove_duplicate_substrings
from pactmill.llm.tables import read_corpus_table
from pactmill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from pactmill.sources.scratch import stage

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text using the consensus container paths for its host."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "container_path", "by_consensus"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and from which items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a checksum for the known formats.

    Known-format spans cover the whole match, so an assignment's span starts at the key name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(F.array_distinct(entries), ",")

    kinds = [secret_format.kind for secret_format in secret_scan.FORMATS]
    documents = read_corpus_table(spark, data_dir, "documents")
    return secret_scan.scan_documents(documents, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance 2.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = group_near_duplicates(documents, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_checksums(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(documents, bpe.Vocabulary.load(rank_file)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its URL template's junk rate."""
    return classify_urls(
        label_pages(read_corpus_table(spark, data_dir, "pages")), URL_RULES
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    content = to_utf8_bytes("text")
    summaries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.unhex(F.md5(content)).alias("text_digest"),
    )
    summaries = stage(summaries)
    links = sharding.build_group_links(summaries, "text_digest")
    return sharding.assign_shards(summaries.drop("text_digest"), links, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded Order MinHash signature, for comparing versions."""
    signatures = fingerprint_documents(read_corpus_table(spark, data_dir, "documents"))
    return signatures.select(
        "doc_id", signature_to_hex("signature").alias("fingerprint")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the corpus and return each document's score and keep flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return quality.classify_documents(documents, quality.train_quality_model(documents))
