"""Consistency checks for documents that are dropped, split or merged between layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactmill.functions.scores import is_confident
from pactmill.functions.text import base_name
from pactmill.operators.insights import INSIGHT_KEY
from pactmill.scale.joins import find_rows_with_duplicate_keys
from pactmill.sources.schemas import FIELDS


def reconcile_layers(
    files: DataFrame, elements: DataFrame, register: DataFrame, index: DataFrame
) -> DataFrame:
    """Return per-layer counts and a reconciliation ``state`` for each path found in any layer.

    The four tables are unioned and aggregated once, which takes one shuffle instead of three outer
    joins.
    """
    layers = [
        files.selectExpr("path", "true AS file"),
        elements.select("path", is_confident().alias("kept")),
        register.selectExpr("path", "true AS registered", "total_elements"),
        index.selectExpr("path", "true AS chunk"),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layers
    )
    counts = unioned.groupBy("path").agg(
        (F.count("file") > 0).alias("has_file"),
        F.count("kept").alias("element_rows"),
        F.count_if("kept").alias("silver_rows"),
        (F.count("registered") > 0).alias("in_register"),
        F.max("total_elements").alias("register_clauses"),
        F.count("chunk").alias("index_chunks"),
    )
    state_sql = """CASE
        WHEN element_rows = 0 AND has_file THEN 'not_extracted'
        WHEN element_rows = 0 THEN 'no_source'
        WHEN silver_rows = 0 THEN 'all_dropped'
        WHEN NOT in_register THEN 'not_registered'
        WHEN register_clauses IS DISTINCT FROM silver_rows THEN 'count_differs'
        ELSE 'consistent' END"""
    return counts.withColumn("state", F.expr(state_sql))


def find_field_conflicts(silver: DataFrame) -> DataFrame:
    """Return the conflicting field values within each contract. Null counts as a distinct value."""
    field_combinations = silver.groupBy("path", *FIELDS).agg(
        F.count("*").alias("rows"), F.min("element_id").alias("first_id")
    )
    value_counts = (
        field_combinations.unpivot(
            ["path", "rows", "first_id"], list(FIELDS), "field", "value"
        )
        .groupBy("path", "field", "value")
        .agg(
            F.sum("rows").alias("element_rows"),
            F.min("first_id").alias("first_element_id"),
        )
    )
    return find_rows_with_duplicate_keys(value_counts, ["path", "field"]).drop(
        "group_size"
    )


def find_name_collisions(silver: DataFrame) -> DataFrame:
    """Return the paths that the gold layer merges because their document names and fields match."""
    path_counts = silver.groupBy("path", *FIELDS).agg(
        F.count("*").alias("path_clauses")
    )
    with_names = path_counts.withColumn("document_name", base_name("path"))
    collisions = find_rows_with_duplicate_keys(
        with_names, INSIGHT_KEY, F.sum("path_clauses").alias("group_clauses")
    )
    return collisions.selectExpr(
        *INSIGHT_KEY,
        "path",
        "path_clauses",
        "group_size AS group_paths",
        "group_clauses"
    )
