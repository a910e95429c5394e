from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from pactmill.__main__ import get_available_jobs
from pactmill.operators.cleaning import clean_elements
from pactmill.operators.insights import contract_insights
from pactmill.queries import layers
from pactmill.sources import tables
from pactmill.sources.inputs import read_table
from pactmill.sources.schemas import SchemaMismatch
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import make_df


@pytest.mark.parametrize("inputs", ["odd_dir", "empty_dir"])
def test_silver_records_rule_counts(spark, request, warehouse, inputs):
    input_dir = request.getfixturevalue(inputs)
    layers.silver_clean_elements(spark, input_dir, warehouse.location)
    counts = warehouse.read(tables.get_rule_counts_table(tables.SILVER_ELEMENTS))
    assert_same_rows(counts, run_reference_sql("expectation_counts", input_dir))
    assert warehouse.database.describe(tables.SILVER_ELEMENTS).quality == "silver"


@pytest.mark.parametrize(
    "job",
    ["silver_clean_elements", "gold_insights", "index_build", "stream_gold_refresh"],
)
def test_input_schema_mismatch_raises(spark, odd_dir, tmp_path, job):
    elements = read_table(spark, odd_dir, "contract_elements")
    invalid_df = elements.drop("page_id").withColumn("confidence_score", F.lit("high"))
    invalid_df.write.parquet(str(tmp_path / "contract_elements.parquet"))
    with pytest.raises(
        SchemaMismatch, match="page_id .* missing; confidence_score .* string"
    ):
        get_available_jobs()[job](spark, str(tmp_path))


def test_custom_rules_split_elements_into_valid_and_quarantined(
    spark, odd_dir, warehouse
):
    rules = {"paged": "page_id >= 1", "sure": "confidence_score >= 0.9"}
    valid_df = layers.silver_strict_quarantine(
        spark, odd_dir, warehouse.location, rules
    )
    quarantined_df = warehouse.read(tables.get_quarantine_table(tables.STRICT_ELEMENTS))
    element_ids = sorted(
        collect_sorted_rows(valid_df, "element_id")
        + collect_sorted_rows(quarantined_df, "element_id")
    )
    assert element_ids == sorted(
        (row["element_id"],) for row in EDGE_CASE_ROWS["contract_elements"]
    )
    violations = dict(collect_sorted_rows(quarantined_df, "element_id", "broken_rules"))
    assert (violations[7], violations[19]) == (["paged", "sure"], ["sure"])


def test_gold_has_one_timestamp_per_run_and_is_overwritten_on_rerun(
    spark, odd_dir, warehouse
):
    first_run = collect_sorted_rows(
        layers.gold_insights(spark, odd_dir, warehouse.location), "processed_at"
    )
    second_run = collect_sorted_rows(
        layers.gold_insights(spark, odd_dir, warehouse.location), "processed_at"
    )
    assert (
        len(first_run) == len(second_run)
        and len(set(first_run)) == len(set(second_run)) == 1
    )
    assert first_run[0] < second_run[0]


def test_gold_can_count_types_instead_of_listing_them(spark):
    types = ("b", None, "a", "b")
    rows = [
        {"path": "a", "confidence_score": 0.9, "element_type": element_type}
        for element_type in types
    ]
    silver = clean_elements(make_df(spark, "contract_elements", rows))
    processed_at = datetime(2024, 1, 1, tzinfo=UTC)
    (gold,) = contract_insights(silver, processed_at, list_types=False).collect()
    assert (gold.total_clauses, gold.clause_types) == (4, {"a": 1, "b": 2})
    assert gold.processed_at.timestamp() == processed_at.timestamp()


def test_resumed_or_repeated_refresh_does_not_duplicate_rows(spark, odd_dir, tmp_path):
    expected = run_reference_sql("layer_sizes", odd_dir)
    layers.bronze_file_ingest(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        report = layers.layers_full_refresh(spark, odd_dir, str(tmp_path))
        documented_tables = report.where("table_name != '' AND comment != ''")
        assert_same_rows(documented_tables.select(*expected.column_names), expected)


def test_summary_schema_extends_register_schema(spark, odd_dir, warehouse):
    layers.contract_summary(spark, odd_dir, warehouse.location)
    register_dtypes = read_table(spark, odd_dir, "contract_register").dtypes
    assert warehouse.read(tables.CONTRACT_SUMMARY).dtypes == [
        *register_dtypes,
        ("risk_score", "string"),
    ]


def test_register_upsert_is_idempotent(spark, odd_dir, warehouse):
    first_run = (
        layers.register_upsert(spark, odd_dir, warehouse.location)
        .drop("action")
        .toArrow()
    )
    second_run = layers.register_upsert(spark, odd_dir, warehouse.location)
    assert str(collect_sorted_rows(second_run.drop("action"))) == str(
        collect_sorted_rows(spark.createDataFrame(first_run))
    )
    assert second_run.where("action = 'inserted'").isEmpty()
    register_dtypes = read_table(spark, odd_dir, "contract_register").dtypes
    assert warehouse.read(tables.CONTRACT_REGISTER).dtypes == register_dtypes


def test_dashboard_table_totals_reconcile(spark, data_dir, warehouse):
    layers.dashboard_refresh(spark, data_dir, warehouse.location)
    counters = warehouse.read(tables.DASHBOARD_COUNTERS).first()
    for table in (tables.DASHBOARD_BY_TYPE, tables.DASHBOARD_BY_LAW):
        assert (
            warehouse.read(table).agg(F.sum("contracts")).first()[0]
            == counters.total_contracts
        )
    lineage = warehouse.read(tables.DASHBOARD_LINEAGE)
    assert lineage.count() == counters.total_clauses
    counts_by_contract = lineage.groupBy("path", "total_elements").count()
    assert counts_by_contract.where("count != total_elements").isEmpty()
