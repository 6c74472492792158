"""Reports over current transactions against reference SQL on the same parsed rows."""

import pytest

from saleslane.operators import customers as C
from saleslane.operators import revenue as R
from saleslane.plans import reports as P
from tests.helpers import assert_same_rows, duck

CASES = [
    ("revenue_by_currency", R.REVENUE_BY_CURRENCY_SQL),
    ("revenue_by_category", R.REVENUE_BY_CATEGORY_SQL),
    ("revenue_by_product", R.REVENUE_BY_PRODUCT_SQL),
    ("revenue_by_brand", R.REVENUE_BY_BRAND_SQL),
    ("revenue_by_payment_method", R.REVENUE_BY_PAYMENT_METHOD_SQL),
    ("daily_revenue", R.DAILY_REVENUE_SQL),
    ("category_payment_pivot", R.CATEGORY_PAYMENT_PIVOT_SQL),
    ("quantity_and_price_histogram", R.QUANTITY_AND_PRICE_HISTOGRAM_SQL),
    ("top_products_per_day", R.TOP_PRODUCTS_PER_DAY_SQL),
    ("largest_sales_per_day", R.LARGEST_SALES_PER_DAY_SQL),
    ("sliding_revenue_windows", R.SLIDING_REVENUE_WINDOWS_SQL),
    ("revenue_cube", R.REVENUE_CUBE_SQL),
    ("revenue_rollup_day_category", R.REVENUE_ROLLUP_DAY_CATEGORY_SQL),
    ("daily_revenue_change", R.DAILY_REVENUE_CHANGE_SQL),
    ("customer_summary", C.CUSTOMER_SUMMARY_SQL),
    ("top_customers_by_revenue", C.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("repeat_purchase_gaps", C.REPEAT_PURCHASE_GAPS_SQL),
    ("running_revenue_per_customer", C.RUNNING_REVENUE_PER_CUSTOMER_SQL),
    ("customer_sessions", C.CUSTOMER_SESSIONS_SQL),
    ("customer_concentration", C.CUSTOMER_CONCENTRATION_SQL),
    ("first_purchase_cohorts", C.FIRST_PURCHASE_COHORTS_SQL),
    ("customer_rfm_scores", C.CUSTOMER_RFM_SCORES_SQL),
    ("price_percentiles_by_category", P.PRICE_PERCENTILES_BY_CATEGORY_SQL),
    ("hourly_revenue_outliers", R.HOURLY_REVENUE_OUTLIERS_SQL),
    ("customer_id_variants", C.CUSTOMER_ID_VARIANTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_con(request, spark, data_dir):
    import os

    folder = os.path.join(data_dir, request.param)
    return folder, duck(spark, folder)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, folder_and_con, name, sql):
    folder, con = folder_and_con
    assert_same_rows(getattr(P, name)(spark, folder), con, sql)
