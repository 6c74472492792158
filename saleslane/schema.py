"""Fixed schemas of the sales feed.

A sale travels as one JSON object with eleven fields; the landed row adds
``revenue``.  Downstream readers rely on the column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a sale message, in wire order, with their Spark types.
SALE_FIELDS: list[tuple[str, T.DataType]] = [
    ("transactionId", T.StringType()),
    ("productId", T.StringType()),
    ("productName", T.StringType()),
    ("productCategory", T.StringType()),
    ("productPrice", T.DoubleType()),
    ("productQuantity", T.IntegerType()),
    ("productBrand", T.StringType()),
    ("currency", T.StringType()),
    ("customerId", T.StringType()),
    ("transactionDate", T.TimestampType()),
    ("paymentMethod", T.StringType()),
]

SALE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALE_FIELDS])
SALE_COLUMNS: list[str] = [n for n, _ in SALE_FIELDS]

# The landed row: the eleven sale fields followed by revenue.
TRANSACTION_COLUMNS: list[str] = SALE_COLUMNS + ["revenue"]
TRANSACTION_SCHEMA = T.StructType(
    list(SALE_SCHEMA.fields) + [T.StructField("revenue", T.DoubleType(), True)]
)

# The message envelope as a Kafka source (or its Parquet stand-in) delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# A landed document: the store's id followed by the transaction row.
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("_id", T.StringType(), True)] + list(TRANSACTION_SCHEMA.fields)
)

# Allowed values the producer draws from, in the producer's own order.
PRODUCT_IDS = ["product1", "product2", "product3", "product4", "product5", "product6"]
PRODUCT_NAMES = ["laptop", "mobile", "tablet", "watch", "headphone", "speaker"]
PRODUCT_CATEGORIES = ["electronic", "fashion", "grocery", "home", "beauty", "sports"]
PRODUCT_BRANDS = ["apple", "samsung", "oneplus", "mi", "boat", "sony"]
CURRENCIES = ["USD", "GBP"]
PAYMENT_METHODS = ["credit_card", "debit_card", "online_transfer"]

# Field name -> allowed values, for the list-valued sale fields.
DOMAINS: dict[str, list[str]] = {
    "productId": PRODUCT_IDS,
    "productName": PRODUCT_NAMES,
    "productCategory": PRODUCT_CATEGORIES,
    "productBrand": PRODUCT_BRANDS,
    "currency": CURRENCIES,
    "paymentMethod": PAYMENT_METHODS,
}

# Price is drawn in cents between these bounds (inclusive); quantity likewise.
PRICE_MIN, PRICE_MAX = 10.0, 1000.0
QUANTITY_MIN, QUANTITY_MAX = 1, 10

# Text layout of transactionDate on the wire: ISO-8601, six fractional digits, no offset.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
