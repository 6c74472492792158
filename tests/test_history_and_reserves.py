"""Customer history at each sale, and the forecast of disputes to come."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from saleslane.operators import history, reserves
from saleslane.operators.versions import current_transactions
from saleslane.plans import reports
from saleslane.plans.tables import messages, table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_reports_equal_reference_sql(spark, folder):
    con = duck(spark, folder)
    assert_same_rows(reports.customer_history_at_sale(spark, folder), con, history.CUSTOMER_HISTORY_AT_SALE_SQL)
    observed = reports.dispute_reserve_forecast(spark, folder).drop("forecast", "forecast_amount")
    assert_same_rows(observed, con, reserves.DISPUTES_AROUND_CUTOFF_SQL)


def test_history_at_equal_times_and_exactly_a_day_apart(spark):
    start = datetime(2024, 7, 1, 12)
    day = timedelta(hours=24)
    sale = lambda i, at, revenue, currency="USD", method="card", customer="ann": (f"t{i}", customer, currency, method, revenue, at, 0, i)
    rows = [
        sale(1, start, 10.0),
        sale(2, start, float("inf"), method=None),
        sale(3, start + day, 30.0, method=None),
        sale(4, start + day + timedelta(microseconds=1), 50.0, currency=None),
        sale(5, start + 2 * day, 0.0, customer=None),
    ]
    schema = "transactionId string, customerId string, currency string, paymentMethod string, revenue double, timestamp timestamp, partition int, offset long"
    disputes = spark.createDataFrame(
        [("t1", start - day), ("t2", start + day), ("t4", start), ("other", start)], "transactionId string, opened_at timestamp"
    )
    parsed = spark.createDataFrame(rows, schema)
    found = {r[0]: tuple(r)[3:] for r in history.customer_history_at_sale(parsed, disputes).collect()}
    assert found == {
        "t1": (0, 0, None, True, 0),
        "t2": (0, 0, None, True, 0),
        "t3": (2, 2, 10.0, False, 1),
        "t4": (3, 1, None, False, 2),
    }
    assert history.customer_history_at_sale(parsed.limit(0), disputes).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_reserve_is_close_to_what_came(spark, data_dir, scale):
    report = reports.dispute_reserve_forecast(spark, f"{data_dir}/{scale}").toPandas()
    assert (report["forecast"] >= 0).all() and (report["forecast_amount"] >= 0).all()
    if report["actual"].sum() >= 100 and report["disputes_so_far"].sum() >= 100:
        assert 0.6 < report["forecast"].sum() / report["actual"].sum() < 1.4
        assert 0.6 < report["forecast_amount"].sum() / report["actual_amount"].sum() < 1.4


def test_later_disputes_do_not_change_the_forecast(spark, sf01):
    cutoff = messages(spark, sf01).agg(F.max("timestamp")).first()[0]
    current, disputes = current_transactions(messages(spark, sf01)), table(spark, sf01, "disputes")
    made = lambda d: reserves.dispute_reserve_forecast(current, d, cutoff).toPandas().sort_values(["sale_day", "currency"], ignore_index=True)
    whole, early, none = made(disputes), made(disputes.where(F.col("opened_at") <= F.lit(cutoff))), made(disputes.limit(0))
    for column in ("forecast", "forecast_amount"):
        assert whole[column].tolist() == pytest.approx(early[column].tolist(), rel=1e-9)
        assert (none[column] == 0).all()
