import pytest

from pactmill import __main__ as command_line
from pactmill.sources import tables
from tests.support.compare import assert_same_rows, run_reference_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)


def test_job_publishes_to_target_and_writes_output(spark, odd_dir, warehouse, tmp_path):
    output = str(tmp_path / "result")
    options = ["--target", warehouse.location, "--output", output]
    command_line.main(["contract_summary", odd_dir, *options])
    assert_same_rows(
        spark.read.parquet(output), run_reference_sql("contract_summary", odd_dir)
    )
    assert warehouse.exists(tables.CONTRACT_SUMMARY)


@pytest.mark.parametrize(
    "job", ["gold_insights", "layers_full_refresh", "stream_gold_refresh"]
)
def test_gold_jobs_can_count_clause_types(spark, odd_dir, warehouse, tmp_path, job):
    output = str(tmp_path / "result")
    options = ["--no-list-types", "--target", warehouse.location, "--output", output]
    command_line.main([job, odd_dir, *options])
    gold = warehouse.read(tables.GOLD_INSIGHTS, otherwise=spark.read.parquet(output))
    assert dict(gold.dtypes)["clause_types"] == "map<string,bigint>"


def test_report_prints_to_stdout(odd_dir, capsys):
    command_line.main(["portfolio_kpis", odd_dir])
    assert "total_contracts" in capsys.readouterr().out


def test_report_rejects_target_option(odd_dir, capsys):
    with pytest.raises(SystemExit):
        command_line.main(["portfolio_kpis", odd_dir, "--target", "anywhere"])
    assert "takes no --target" in capsys.readouterr().err
