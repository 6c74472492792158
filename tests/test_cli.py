"""The command-line runner finds jobs by name."""

import pytest

from saleslane import cli


def test_job_names_cover_the_plan_modules():
    names = cli.job_names()
    for name in ["daily_revenue", "message_quality_report", "stream_transactions_to_store", "customer_sessions"]:
        assert name in names


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    job = cli.find_job("revenue_by_currency")
    job(spark, sf001).write.parquet(out)
    assert spark.read.parquet(out).count() > 0
