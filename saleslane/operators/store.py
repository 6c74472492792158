"""The landed collection against the topic: merges, reconciliation and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.functions.codec import encode_messages, wire_time
from saleslane.functions.timecols import parse_utc_wall_text, truncate_to_millis
from saleslane.schema import SALE_COLUMNS, TRANSACTION_COLUMNS, WIRE_TIME_FORMAT


def as_stored(rows: DataFrame) -> DataFrame:
    """Rows as the store keeps them: the twelve columns, sale time cut to milliseconds."""
    return rows.select(*[truncate_to_millis(c).alias(c) if c == "transactionDate" else F.col(c) for c in TRANSACTION_COLUMNS])


def merge_into_collection(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Collection after upserting ``source`` rows keyed by transactionId.

    Stored documents whose id appears in the source are replaced by the
    source row; all other documents, null ids included, are kept as they are;
    unmatched source rows are added.  Idempotent: merging the same source
    again yields the same collection.
    """
    src = as_stored(source.where(F.col("transactionId").isNotNull()))
    ids = src.select("transactionId")
    # Documents without an id are kept as they are and skip the join's shuffle.
    keyed = stored.where(F.col("transactionId").isNotNull())
    kept = keyed.join(ids, "transactionId", "left_anti").select(*TRANSACTION_COLUMNS)
    no_id = stored.where(F.col("transactionId").isNull()).select(*TRANSACTION_COLUMNS)
    return kept.unionByName(no_id).unionByName(src)


def store_duplicate_documents(documents: DataFrame) -> DataFrame:
    """Transactions stored more than once, with distinct versions and first/last document ids."""
    others = F.struct(*[c for c in TRANSACTION_COLUMNS if c != "transactionId"])
    grouped = documents.where(F.col("transactionId").isNotNull()).groupBy("transactionId").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct(others).alias("distinct_versions"),
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
    )
    return grouped.where(F.col("documents") > 1)


def reconcile_topic_with_store(current: DataFrame, documents: DataFrame) -> DataFrame:
    """Each transactionId found in the topic, the store or both, with its document count."""
    topic = current.select("transactionId").distinct().withColumn("_t", F.lit(True))
    store = documents.where(F.col("transactionId").isNotNull()).groupBy("transactionId").agg(F.count(F.lit(1)).alias("_n"))
    both = topic.join(store, "transactionId", "full_outer")
    side = F.when(F.col("_t") & F.col("_n").isNotNull(), "both").when(F.col("_t"), "topic_only").otherwise("store_only")
    return both.select("transactionId", side.alias("side"), F.coalesce("_n", F.lit(0)).cast("long").alias("store_documents"))


def store_topic_field_mismatch(current: DataFrame, documents: DataFrame) -> DataFrame:
    """(document, field) pairs whose stored value differs from the topic's current value."""
    fields = [c for c in SALE_COLUMNS if c != "transactionId"]
    topic = current.select("transactionId", *[F.col(c).alias(f"t_{c}") for c in fields])
    docs = documents.where(F.col("transactionId").isNotNull()).select("_id", "transactionId", *fields)
    joined = docs.join(topic, "transactionId")
    diffs = []
    for c in fields:
        t = truncate_to_millis(f"t_{c}") if c == "transactionDate" else F.col(f"t_{c}")
        diffs.append(F.when(~F.col(c).eqNullSafe(t), F.lit(c)))
    named = joined.select("_id", "transactionId", F.explode(F.array_compact(F.array(*diffs))).alias("field"))
    return named


def wire_timestamp_text(documents: DataFrame) -> DataFrame:
    """Sale time rendered as producer wire text, and whether it reads back to the same instant."""
    docs = documents.where(F.col("transactionDate").isNotNull())
    wire = wire_time("transactionDate")
    back = parse_utc_wall_text(wire, WIRE_TIME_FORMAT)
    return docs.select("_id", wire.alias("wire"), F.coalesce(back == F.col("transactionDate"), F.lit(False)).alias("roundtrip_equal"))


def encode_store_as_messages(documents: DataFrame, topic: str) -> DataFrame:
    """Landed documents as keyed JSON messages for ``topic``."""
    return encode_messages(documents.select(*SALE_COLUMNS).withColumn("topic", F.lit(topic)))


# Reference SQL (DuckDB) over ``tx_documents`` and ``current_transactions``.
STORE_DUPLICATE_DOCUMENTS_SQL = """
select transactionId, count(*) as documents,
       count(distinct struct_pack(productId, productName, productCategory, productPrice, productQuantity, productBrand,
                                  currency, customerId, transactionDate, paymentMethod, revenue)) as distinct_versions,
       min(_id) as first_id, max(_id) as last_id
from tx_documents where transactionId is not null group by 1 having count(*) > 1
"""

RECONCILE_TOPIC_WITH_STORE_SQL = """
with t as (select distinct transactionId from current_transactions),
s as (select transactionId, count(*) as n from tx_documents where transactionId is not null group by 1)
select coalesce(t.transactionId, s.transactionId) as transactionId,
       case when t.transactionId is not null and s.transactionId is not null then 'both'
            when t.transactionId is not null then 'topic_only' else 'store_only' end as side,
       coalesce(s.n, 0) as store_documents
from t full outer join s on t.transactionId = s.transactionId
"""

READ_LANDED_COLLECTION_SQL = """
select transactionId, productId, productName, productCategory, productPrice, productQuantity, productBrand, currency,
       customerId, transactionDate, paymentMethod, revenue from tx_documents
"""

WIRE_TIMESTAMP_TEXT_SQL = """
select _id, strftime(transactionDate, '%Y-%m-%dT%H:%M:%S.%f') as wire, true as roundtrip_equal
from tx_documents where transactionDate is not null
"""

STORE_TOPIC_FIELD_MISMATCH_SQL = """
with j as (select d.*, c.productId as t1, c.productName as t2, c.productCategory as t3, c.productPrice as t4,
                  c.productQuantity as t5, c.productBrand as t6, c.currency as t7, c.customerId as t8,
                  make_timestamp(epoch_us(c.transactionDate) - (epoch_us(c.transactionDate) % 1000)) as t9,
                  c.paymentMethod as t10
           from tx_documents d join current_transactions c using (transactionId))
select _id, transactionId, field from (
  select _id, transactionId, 'productId' as field, productId is distinct from t1 as diff from j
  union all select _id, transactionId, 'productName', productName is distinct from t2 from j
  union all select _id, transactionId, 'productCategory', productCategory is distinct from t3 from j
  union all select _id, transactionId, 'productPrice', productPrice is distinct from t4 from j
  union all select _id, transactionId, 'productQuantity', productQuantity is distinct from t5 from j
  union all select _id, transactionId, 'productBrand', productBrand is distinct from t6 from j
  union all select _id, transactionId, 'currency', currency is distinct from t7 from j
  union all select _id, transactionId, 'customerId', customerId is distinct from t8 from j
  union all select _id, transactionId, 'transactionDate', epoch_us(transactionDate) is distinct from epoch_us(t9) from j
  union all select _id, transactionId, 'paymentMethod', paymentMethod is distinct from t10 from j)
where diff
"""
