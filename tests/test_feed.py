"""Feed, profile, dispute, delivery and store jobs against reference SQL."""

import os

import pytest

from saleslane.operators import delivery as DL
from saleslane.operators import disputes as DS
from saleslane.operators import profiles as PR
from saleslane.operators import quality as Q
from saleslane.operators import store as ST
from saleslane.operators import versions as V
from saleslane.plans import feed as FD
from saleslane.plans import reports as P
from saleslane.streaming.upserts import HOURLY_REVENUE_SQL
from tests.helpers import assert_same_rows, duck

CASES = [
    (P.latest_versions, V.LATEST_TRANSACTION_VERSION_SQL),
    (FD.drop_redelivered_messages, V.DROP_REDELIVERED_MESSAGES_SQL),
    (FD.latest_customer_profile, PR.LATEST_CUSTOMER_PROFILE_SQL),
    (FD.customer_profile_history, PR.CUSTOMER_PROFILE_HISTORY_SQL),
    (FD.buyers_without_profile, PR.BUYERS_WITHOUT_PROFILE_SQL),
    (FD.profile_as_of_sale, PR.PROFILE_AS_OF_SALE_SQL),
    (P.revenue_by_age_band, PR.REVENUE_BY_AGE_BAND_SQL),
    (FD.disputed_amount_by_reason, DS.DISPUTED_AMOUNT_BY_REASON_SQL),
    (FD.dispute_rate_by_payment_method, DS.DISPUTE_RATE_BY_PAYMENT_METHOD_SQL),
    (FD.dispute_latency, DS.DISPUTE_LATENCY_SQL),
    (FD.delivery_summary, DL.DELIVERY_SUMMARY_SQL),
    (FD.failed_sends_by_error, DL.FAILED_SENDS_BY_ERROR_SQL),
    (FD.partition_offset_gaps, DL.PARTITION_OFFSET_GAPS_SQL),
    (FD.reconcile_delivery_reports, DL.RECONCILE_DELIVERY_REPORTS_SQL),
    (FD.delivery_latency_percentiles, DL.DELIVERY_LATENCY_PERCENTILES_SQL),
    (FD.producer_run_throughput, DL.PRODUCER_RUN_THROUGHPUT_SQL),
    (FD.store_landing_lag, DL.STORE_LANDING_LAG_SQL),
    (FD.quarantined_messages, Q.QUARANTINE_BAD_MESSAGES_SQL),
    (FD.message_quality_report, Q.MESSAGE_QUALITY_REPORT_SQL),
    (FD.late_sales_report, Q.LATE_SALES_REPORT_SQL),
    (FD.arrival_lag_percentiles, Q.ARRIVAL_LAG_PERCENTILES_SQL),
    (FD.store_duplicate_documents, ST.STORE_DUPLICATE_DOCUMENTS_SQL),
    (FD.reconcile_topic_with_store, ST.RECONCILE_TOPIC_WITH_STORE_SQL),
    (FD.read_landed_collection, ST.READ_LANDED_COLLECTION_SQL),
    (FD.wire_timestamp_text, ST.WIRE_TIMESTAMP_TEXT_SQL),
    (FD.field_null_profile, Q.FIELD_NULL_PROFILE_SQL),
    (FD.store_topic_field_mismatch, ST.STORE_TOPIC_FIELD_MISMATCH_SQL),
    (FD.hourly_revenue_batch, HOURLY_REVENUE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_con(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duck(spark, folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder_and_con, job, sql):
    folder, con = folder_and_con
    assert_same_rows(job(spark, folder), con, sql)


def test_merge_is_idempotent(spark, sf01):
    from saleslane.operators.store import merge_into_collection
    from saleslane.operators.versions import latest_transaction_version
    from saleslane.plans.tables import documents, messages
    from saleslane.schema import TRANSACTION_COLUMNS

    source = latest_transaction_version(messages(spark, sf01))
    once = merge_into_collection(documents(spark, sf01).select(*TRANSACTION_COLUMNS), source)
    twice = merge_into_collection(once, source)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    per_id = once.where("transactionId is not null").groupBy("transactionId").count()
    matched = per_id.join(source.select("transactionId"), "transactionId")
    assert matched.where("count > 1").count() == 0
