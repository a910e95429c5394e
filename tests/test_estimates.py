"""Tests comparing sketch-based quantiles and distinct counts with exact values."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pactmill.operators.extraction_quality import estimate_cardinality_by_law
from pactmill.queries.portfolio import jurisdiction_distinct_estimates
from pactmill.queries.quality import confidence_quantiles
from tests.support.compare import run_reference_sql, collect_sorted_rows
from tests.support.tables import read_rows


@pytest.mark.parametrize("inputs", ["data_dir", "odd_dir"])
def test_quantile_rank_error_is_within_one_percent(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    scores = defaultdict(list)
    for row in read_rows(input_dir, "contract_elements"):
        if row["confidence_score"] is not None and math.isfinite(
            row["confidence_score"]
        ):
            scores[row["element_type"]].append(row["confidence_score"])

    result = collect_sorted_rows(confidence_quantiles(spark, input_dir))
    assert {row[:2] for row in result} == {
        (t, p) for t in scores for p in (1, 5, 25, 50, 75, 95)
    }
    for element_type, percentile, scored_rows, score in result:
        type_scores = np.array(scores[element_type])
        assert scored_rows == len(type_scores) and score in type_scores
        assert 100 * np.mean(type_scores < score) <= percentile + 1
        assert 100 * np.mean(type_scores <= score) >= percentile - 1


@pytest.mark.parametrize("inputs", ["data_dir", "odd_dir"])
def test_small_distinct_counts_are_exact(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    rows_by_law = defaultdict(list)
    for row in run_reference_sql("silver_clean_elements", input_dir).to_pylist():
        rows_by_law[
            "-" if row["governing_law"] is None else row["governing_law"]
        ].append(row)

    def count_distinct(rows, *columns):
        return len({row[column] for row in rows for column in columns} - {None})

    assert collect_sorted_rows(jurisdiction_distinct_estimates(spark, input_dir)) == [
        (
            law,
            len(rows),
            count_distinct(rows, "path"),
            count_distinct(rows, "party_1_name", "party_2_name"),
            count_distinct(rows, "content_text"),
        )
        for law, rows in sorted(rows_by_law.items())
    ]


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    silver = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "'Vale' AS governing_law",
        "string(id div 2) AS path",
        "string(id) AS content_text",
        "string(id) AS party_1_name",
        "string(id + 100000) AS party_2_name",
    )
    duplicated_df = (
        silver.union(silver.where("hash(path) > 0"))
        .repartition(5)
        .orderBy(F.desc("path"))
    )
    baseline, with_duplicates = (
        estimate_cardinality_by_law(df).first()[2:] for df in (silver, duplicated_df)
    )
    assert (
        baseline
        == with_duplicates
        == pytest.approx((100_000, 300_000, 200_000), rel=0.03)
    )
