"""Small test corpora and shared helpers. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pactmill.llm import queries

Document = tuple[int | None, str | None]

_SYLLABLES = "an ber cho da en fi gu ho in ja ke lo mi né or pu qua ri sö tu".split()
_FUNCTION_WORDS = "a an and as at be by in is it of on or the to".split()

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = """
    a b anchor bucket component_id count fingerprint group home host id kept lane leader marks
    offset path root row row_hash shape shard slot spans template text_hash token_ids votes
""".split()


def prose(seed: object, num_words: int) -> str:
    """Generate deterministic sentences of synthetic words mixed with short function words."""
    rng, sentences = random.Random(str(seed)), []
    while num_words > 0:
        sentence = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(min(num_words, rng.randint(5, 16)))
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
        num_words -= len(sentence)
    return " ".join(sentences)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "Two Words"),
    (6, prose("copied", 60)),
    (6, prose("copied", 60)),
    (7, prose("copied", 60)),
    (7, prose("same id", 40)),
    (None, prose("copied", 60)),
    (None, prose("no id", 30)),
    (None, None),
    (-(2**63), "\0" * 70 + " 😀 İß 漢字かな \N{ZERO WIDTH NO-BREAK SPACE}\x85 it's"),
    (2**63 - 1, "a" * 3_000),
    (2**53 + 1, prose("long", 40_000)),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of up to two partitions, with extra columns from CLASHING_NAMES."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(2)
    extra_cols = [
        F.lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, without using Spark."""
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet")).select(columns)
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the reference SQL files stored next to the jobs, using DuckDB."""
    sql = Path(queries.__file__).with_name(f"{query_name}.sql").read_text("utf-8")
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()
