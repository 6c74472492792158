"""Settlement, day-by-day revenue, linked accounts, forecasts and the shared export."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from saleslane.operators import accounts, forecast, fraud, settlement, sharing
from saleslane.operators.profiles import latest_customer_profile
from saleslane.operators.versions import current_transactions, parsed_with_envelope
from saleslane.plans import jobs, reports
from saleslane.plans.tables import messages, table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_reports_equal_reference_sql(spark, folder):
    con = duck(spark, folder)
    assert_same_rows(reports.monthly_settlement(spark, folder), con, settlement.MONTHLY_SETTLEMENT_SQL)
    assert_same_rows(reports.revenue_as_known_each_day(spark, folder), con, settlement.REVENUE_AS_KNOWN_EACH_DAY_SQL)
    assert_same_rows(reports.linked_customer_accounts(spark, folder), con, accounts.LINKED_CUSTOMER_ACCOUNTS_SQL)


def test_last_known_revenue_equals_current_totals(spark, sf01):
    known = reports.revenue_as_known_each_day(spark, sf01)
    last = known.groupBy("sale_day", "currency").agg(F.max_by(F.struct("sales", "revenue"), "known_day").alias("l")).where("l.sales > 0")
    totals = {(r["day"], r["currency"]): r for r in reports.daily_revenue(spark, sf01).withColumnRenamed("sale_day", "day").collect()}
    rows = last.collect()
    assert len(rows) == len([k for k in totals if k[0] is not None])
    for r in rows:
        want = totals[r["sale_day"], r["currency"]]
        assert r["l"]["sales"] == want["sales"] and math.isclose(r["l"]["revenue"], want["revenue"], rel_tol=1e-9, abs_tol=1e-6)


def test_long_chains_and_large_groups_are_connected(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    star = [(f"s{i:03}", "s000") for i in range(1, 300)]
    links = spark.createDataFrame(chain[::-1] + star + [("z", "z")], "a string, b string")
    groups = {r["node"]: r["group"] for r in accounts.connected_groups(links).collect()}
    assert groups == {**{f"c{i:03}": "c000" for i in range(121)}, **{f"s{i:03}": "s000" for i in range(300)}}
    assert accounts.connected_groups(links.limit(0)).count() == 0


def test_forecast_ranks_customers_and_ignores_later_messages(spark, sf01, tmp_path):
    tested = jobs.customer_purchase_forecast(spark, sf01, out=str(tmp_path / "forecast")).toPandas()
    assert (tested["actual"] > 0).sum() >= 100
    assert tested["forecast"].rank().corr(tested["actual"].rank()) >= 0.5 and (tested["forecast"] >= 0).all()
    # The forecast adds up to about what was bought.
    assert 0.5 < tested["forecast"].sum() / tested["actual"].sum() < 2
    ahead = spark.read.parquet(str(tmp_path / "forecast" / "next_days"))
    assert ahead.count() >= len(tested)

    bought = forecast.purchases(parsed_with_envelope(messages(spark, sf01)))
    latest = messages(spark, sf01).agg(F.max("timestamp")).first()[0]
    cutoff = latest - timedelta(days=7)
    earlier = forecast.tested_forecast(bought.where(F.col("at") <= F.unix_micros(F.lit(cutoff))), latest).toPandas()
    merged = tested.merge(earlier, on="customerId", suffixes=("", "_again"))
    assert len(merged) == len(tested) and (merged["forecast"] == merged["forecast_again"]).all() and (earlier["actual"] == 0).all()


def test_forecast_without_purchases(spark):
    none = spark.createDataFrame([], "customerId string, at bigint")
    assert forecast.tested_forecast(none, datetime(2024, 7, 1)).count() == 0


def test_shared_export(spark, folder):
    secret = "made up for this test"
    current = current_transactions(messages(spark, folder))
    profiles = latest_customer_profile(table(spark, folder, "customer_profiles"))
    shared = sharing.shareable_sales(current, profiles, secret)
    tokens = current.select("customerId").distinct().withColumn("customer_token", sharing.customer_token("customerId", secret))
    named = shared.join(tokens, shared["customer_token"].eqNullSafe(tokens["customer_token"])).drop("customer_token")
    con = duck(spark, folder)
    con.register("latest_profiles", profiles.toArrow())
    assert_same_rows(named.select("customerId", *shared.columns[1:]), con, sharing.SHAREABLE_SALES_SQL)
    few = shared.where("sex is not null or birth_decade is not null").groupBy("sex", "birth_decade").agg(F.count_distinct("customer_token").alias("n"))
    assert few.where("n < 5").count() == 0


def test_tokens_need_the_secret(spark):
    ids = spark.createDataFrame([("a",), ("A",), ("",), (None,)], "id string")
    tokens = lambda secret: [r[0] for r in ids.select(sharing.customer_token("id", secret)).collect()]
    one, other = tokens("one"), tokens("other")
    assert one == tokens("one") and one[3] is None
    assert len({*one[:3], *other[:3]}) == 6


def test_high_scores_start_at_an_exact_cut_with_ties(spark):
    scores = [0.9] * 3 + [0.8] * 4 + [0.1] * 93
    rows = [(s, "card" if i % 2 else None) for i, s in enumerate(scores)]
    report = fraud.scores_by_payment_method(spark.createDataFrame(rows, "fraud_score double, paymentMethod string")).collect()
    # Three scores are too few to be 5%, so the cut is 0.8 and seven scores are high.
    assert sum(r["scored"] * r["high_share"] for r in report) == pytest.approx(7)
    assert {r["paymentMethod"]: r["scored"] for r in report} == {"card": 50, None: 50}


def test_fraud_scores_of_the_topic(spark, sf01):
    report = {r["paymentMethod"]: r for r in jobs.fraud_scores_by_payment_method(spark, sf01).collect()}
    scored = sum(r["scored"] for r in report.values())
    assert scored == parsed_with_envelope(messages(spark, sf01)).where("transactionId is not null").count()
    assert sum(r["scored"] * r["high_share"] for r in report.values()) / scored >= 0.05
    assert all(0 <= r["mean_score"] <= 1 and 0 <= r["high_share"] <= 1 for r in report.values())
