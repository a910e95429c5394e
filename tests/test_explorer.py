from pactmill.operators.explorer import list_contracts, select_contracts
from pactmill.operators.reports import format_metric_captions, compute_headline_metrics
from pactmill.queries.portfolio import filter_contracts
from pactmill.sources.inputs import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.odd_rows import EDGE_CASE_ROWS
from tests.support.tables import make_df

UNEVEN_CONTRACTS = [
    {"path": "short", "total_elements": 1, "avg_confidence": 0.6},
    {"path": "long", "total_elements": 1_233, "avg_confidence": 1.0},
]


def test_select_contracts_matches_saved_filter_results(spark, odd_dir):
    contracts = list_contracts(read_table(spark, odd_dir, "contract_register"))
    filtered_df = filter_contracts(spark, odd_dir)
    for filter_id, *filter_values in (
        row.values() for row in EDGE_CASE_ROWS["explorer_filters"]
    ):
        expected = filtered_df.where(f"filter_id = {filter_id}").drop("filter_id")
        assert_same_rows(
            select_contracts(contracts, *filter_values).select(*expected.columns),
            expected,
        )


def test_headline_metrics_weight_contracts_equally(spark):
    contracts = list_contracts(make_df(spark, "contract_register", UNEVEN_CONTRACTS))
    assert collect_sorted_rows(compute_headline_metrics(contracts)) == [
        (2, 1_234, 80.0)
    ]


def test_captions_use_thousands_separators_and_percent_signs(spark):
    contracts = list_contracts(make_df(spark, "contract_register", UNEVEN_CONTRACTS))
    headline = format_metric_captions(contracts).where("panel = 'headline'")
    assert collect_sorted_rows(headline, "text") == [("1,234",), ("2",), ("80.0%",)]
