"""Helpers for building small input tables. Columns omitted from a row default to null."""

import uuid
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pactmill.sources.schemas import INPUT_SCHEMAS

Rows = list[dict[str, Any]]


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def clauses(*texts: str) -> Rows:
    """Build high-confidence element rows for a single contract, with IDs starting at 0."""
    defaults = {"path": "a/lease.txt", "page_id": 1, "confidence_score": 0.9}
    return [
        defaults | {"element_id": n, "content_text": text}
        for n, text in enumerate(texts)
    ]


def write_table(data_dir: Path, name: str, rows: Rows) -> Path:
    """Append a Parquet file to an input table, using small row groups to exercise pruning."""
    path = data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), path, row_group_size=max(2, len(rows) // 40)
    )
    return path


def read_rows(data_dir: str, name: str) -> Rows:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_valid_vectors(rows: Rows, key_col: str) -> tuple[Rows, np.ndarray]:
    """Return rows with valid embeddings, deduplicated and sorted by key, and their unit vectors."""
    rows_by_key = {}
    for row in rows:
        vector = np.array(row.get("embedding") or [], dtype=float)
        if len(vector) == 64 and np.isfinite(vector).all() and vector.any():
            rows_by_key[row[key_col]] = row
    sorted_rows = [rows_by_key[key] for key in sorted(rows_by_key)]
    matrix = np.array([row["embedding"] for row in sorted_rows], dtype=float).reshape(
        -1, 64
    )
    return sorted_rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
