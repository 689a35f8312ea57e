"""Schemas of the transaction record, the message envelope and the lake layers."""

from pyspark.sql import types as T

# The 20 transaction fields: the union of live and backfilled producers.
TRANSACTION_FIELDS = [
    ("transaction_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("sender_bank_code", T.StringType()),
    ("sender_upi_id", T.StringType()),
    ("merchant_upi_id", T.StringType()),
    ("merchant_category_code", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("upi_app", T.StringType()),
    ("status", T.StringType()),
    ("merchant_category_name", T.StringType()),
    ("merchant_tier", T.StringType()),
    ("city", T.StringType()),
    ("device_type", T.StringType()),
    ("is_fraud", T.BooleanType()),
    ("sender_bank_name", T.StringType()),
    ("failure_reason", T.StringType()),
    ("original_index", T.LongType()),
    ("fraud_score", T.DoubleType()),
    ("data_source", T.StringType()),
]
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])

LANDING_COLUMNS = ["year", "month", "day"]
BRONZE_COLUMNS = TRANSACTION_COLUMNS + LANDING_COLUMNS
BRONZE_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields + [T.StructField(c, T.IntegerType(), True) for c in LANDING_COLUMNS]
)

# Columns Silver adds to Bronze, in order.
SILVER_EXTRA_COLUMNS = [
    "processed_timestamp", "transaction_date", "transaction_hour", "is_high_value",
    "amount_bucket", "data_quality_flag", "partition_year", "partition_month", "partition_bank",
]
SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_EXTRA_COLUMNS
SILVER_PARTITIONS = ["partition_year", "partition_month", "partition_bank"]

# Payload fields a live message body may carry (the live producer's 17 fields).
PAYLOAD_TEXT_FIELDS = [
    "transaction_id", "timestamp", "sender_bank_code", "sender_bank_name", "sender_upi_id",
    "merchant_upi_id", "merchant_category_code", "merchant_category_name", "merchant_tier",
    "currency", "upi_app", "status", "failure_reason", "city", "device_type",
]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("transaction_type", T.StringType(), True),
    T.StructField("body", T.StringType(), True),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

CARD_FEATURES = [f"V{i}" for i in range(1, 29)]
