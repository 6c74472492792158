"""Jobs checking the feed itself: parsing, validation, topic health, profiles, disputes, store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslane.functions.codec import parse_messages
from saleslane.operators import delivery as DL
from saleslane.operators import disputes as DS
from saleslane.operators import profiles as PR
from saleslane.operators import quality as Q
from saleslane.operators import sketches as SK
from saleslane.operators import store as ST
from saleslane.operators.versions import current_transactions, drop_redelivered, parsed_with_envelope
from saleslane.plans.tables import documents, messages, table
from saleslane.schema import TRANSACTION_COLUMNS
from saleslane.sources.store import landed_transactions, register_collection


def transactions_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming job's rows computed as one batch over the whole topic."""
    return parse_messages(messages(spark, folder))


def field_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and NaN counts for each of the job's twelve columns."""
    return Q.field_null_profile(parse_messages(messages(spark, folder)))


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and share per validation outcome."""
    return Q.message_quality_report(parse_messages(messages(spark, folder)))


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages failing validation, with the first failing rule."""
    rows = Q.with_reason(parsed_with_envelope(messages(spark, folder)))
    return rows.where(F.col("reason").isNotNull()).select("partition", "offset", "transactionId", "reason")


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages carrying each top-level JSON field name, expected names always listed."""
    return Q.schema_drift_report(messages(spark, folder))


def generated_feed_domain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (field, outcome) against the producer's value domains and run windows."""
    return Q.domain_outcomes(parse_messages(messages(spark, folder)), table(spark, folder, "producer_runs"))


def late_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales more than eight days older than their message, or dated after it."""
    return Q.late_sales_report(parsed_with_envelope(messages(spark, folder)))


def arrival_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percentiles of message time minus sale time per currency."""
    return Q.arrival_lag_percentiles(parsed_with_envelope(messages(spark, folder)))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per (UTC day, currency)."""
    return SK.approx_distinct_customers(parse_messages(messages(spark, folder)))


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding more than 1% of messages, from mergeable bounded summaries."""
    return SK.heavy_hitter_customers(parse_messages(messages(spark, folder)))


def drop_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The first of each group of byte-equal messages, with the group size."""
    return drop_redelivered(messages(spark, folder))


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and offset range per topic partition."""
    return DL.delivery_summary(messages(spark, folder))


def delivery_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact acknowledgement latency percentiles per (partition, hour)."""
    return DL.delivery_latency_percentiles(messages(spark, folder), table(spark, folder, "delivery_reports"))


def reconcile_delivery_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Unacknowledged messages, acknowledgements without a message, failed sends."""
    return DL.reconcile_delivery_reports(messages(spark, folder), table(spark, folder, "delivery_reports"))


def failed_sends_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Failed sends and distinct keys per (error text, UTC hour)."""
    return DL.failed_sends_by_error(table(spark, folder, "delivery_reports"))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each partition's offset sequence."""
    return DL.partition_offset_gaps(messages(spark, folder))


def producer_run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, active minutes and peak minute per producer run."""
    return DL.producer_run_throughput(messages(spark, folder), table(spark, folder, "producer_runs"))


def store_landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from message to document insert per UTC hour."""
    return DL.store_landing_lag(current_transactions(messages(spark, folder), []), documents(spark, folder))


def latest_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent snapshot of each username."""
    return PR.latest_customer_profile(table(spark, folder, "customer_profiles"))


def customer_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals per username, one per distinct successive version."""
    return PR.customer_profile_history(table(spark, folder, "customer_profiles"))


def profile_as_of_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Each current sale with the profile version valid at its sale time."""
    profiles = table(spark, folder, "customer_profiles")
    return PR.profile_as_of_sale(current_transactions(messages(spark, folder), ["customerId", "transactionDate", "revenue", "currency"]), profiles)


def buyers_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers whose id matches no username exactly."""
    return PR.buyers_without_profile(current_transactions(messages(spark, folder), ["customerId"]), table(spark, folder, "customer_profiles"))


def dispute_rate_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Disputed and fraud sales and dispute rate per (payment method, currency)."""
    return DS.dispute_rate_by_payment_method(current_transactions(messages(spark, folder), ["paymentMethod", "currency"]), table(spark, folder, "disputes"))


def disputed_amount_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed amounts and outcomes per normalised dispute reason."""
    return DS.disputed_amount_by_reason(table(spark, folder, "disputes"))


def dispute_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Days from sale to dispute per normalised reason."""
    return DS.dispute_latency(current_transactions(messages(spark, folder), ["transactionDate"]), table(spark, folder, "disputes"))


def read_landed_collection(spark: SparkSession, folder: str, view: str = "landed_transactions") -> DataFrame:
    """The collection in the job's twelve columns, registered as a view for SQL."""
    from saleslane.plans.tables import table_path

    return register_collection(spark, table_path(folder, "tx_documents"), view)


def store_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions stored more than once in the collection."""
    return ST.store_duplicate_documents(documents(spark, folder))


def reconcile_topic_with_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each transactionId found in the topic, the store or both."""
    return ST.reconcile_topic_with_store(current_transactions(messages(spark, folder), []), documents(spark, folder))


def store_topic_field_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Fields whose stored value differs from the topic's current value."""
    return ST.store_topic_field_mismatch(current_transactions(messages(spark, folder)), documents(spark, folder))


def wire_timestamp_text(spark: SparkSession, folder: str) -> DataFrame:
    """Sale times rendered as producer wire text, with a read-back check."""
    return ST.wire_timestamp_text(documents(spark, folder))


def landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The collection's twelve columns, values as stored."""
    return landed_transactions(documents(spark, folder)).select(*TRANSACTION_COLUMNS)


def hourly_revenue_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly streaming totals computed as one batch, for backfills and checks."""
    from saleslane.streaming.upserts import hourly_revenue

    return hourly_revenue(parsed_with_envelope(messages(spark, folder)))
