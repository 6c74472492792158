"""Reference SQL (DuckDB) over the raw tables only, keyed by report name.

These reports need no JSON parsing, so their SQL reads the tables exactly as
stored (views named tx_messages, tx_documents, customer_profiles, disputes,
delivery_reports, producer_runs) and states the whole result.
"""

from saleslane.operators import delivery as DL
from saleslane.operators import disputes as DS
from saleslane.operators import profiles as PR
from saleslane.operators import store as ST
from saleslane.operators import versions as V

ORACLES: dict[str, str] = {
    "delivery_summary": DL.DELIVERY_SUMMARY_SQL,
    "failed_sends_by_error": DL.FAILED_SENDS_BY_ERROR_SQL,
    "partition_offset_gaps": DL.PARTITION_OFFSET_GAPS_SQL,
    "reconcile_delivery_reports": DL.RECONCILE_DELIVERY_REPORTS_SQL,
    "delivery_latency_percentiles": DL.DELIVERY_LATENCY_PERCENTILES_SQL,
    "producer_run_throughput": DL.PRODUCER_RUN_THROUGHPUT_SQL,
    "drop_redelivered_messages": V.DROP_REDELIVERED_MESSAGES_SQL,
    "latest_customer_profile": PR.LATEST_CUSTOMER_PROFILE_SQL,
    "customer_profile_history": PR.CUSTOMER_PROFILE_HISTORY_SQL,
    "disputed_amount_by_reason": DS.DISPUTED_AMOUNT_BY_REASON_SQL,
    "store_duplicate_documents": ST.STORE_DUPLICATE_DOCUMENTS_SQL,
    "read_landed_collection": ST.READ_LANDED_COLLECTION_SQL,
    "wire_timestamp_text": ST.WIRE_TIMESTAMP_TEXT_SQL,
}
