"""Declared schemas of every table and record the engine reads or writes."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DecimalType, DoubleType, LongType,
    StringType, StructField, StructType, TimestampType,
)

#: A delivered message: the body bytes and when the subscriber received it.
MESSAGE = StructType([
    StructField("value", BinaryType(), False),
    StructField("arrival_ts", TimestampType(), False),
])

#: One line of an export file.
EXPORT_LINE = StructType([
    StructField("file_path", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("value", StringType(), False),
])

#: A decoded, validated change envelope; payloads are JSON text.
ENVELOPE = StructType([
    StructField("event_id", StringType(), False),
    StructField("event_timestamp", TimestampType(), False),
    StructField("ingested_at", TimestampType(), True),
    StructField("source_table", StringType(), False),
    StructField("business_key", StringType(), False),
    StructField("operation", StringType(), False),
    StructField("payload", StringType(), False),
    StructField("payload_before", StringType(), True),
    StructField("schema_version", LongType(), False),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

#: A record set aside because it could not be decoded or validated.
DEAD_LETTER = StructType([
    StructField("raw", StringType(), True),
    StructField("error", StringType(), False),
    StructField("ts", TimestampType(), False),
])

#: The canonical event table (raw layer), partitioned by ``partition_date``.
RAW_EVENT = StructType([
    StructField("event_id", StringType(), True),
    StructField("event_timestamp", TimestampType(), True),
    StructField("ingested_at", TimestampType(), True),
    StructField("source_table", StringType(), True),
    StructField("business_key", StringType(), True),
    StructField("operation", StringType(), True),
    StructField("payload_json", StringType(), True),
    StructField("payload_before_json", StringType(), True),
    StructField("schema_version", LongType(), True),
    StructField("partition_date", DateType(), True),
])

RAW_EVENT_COLUMNS = [f.name for f in RAW_EVENT.fields]

#: Bronze: raw columns with parsed payloads (JSON text, null when invalid).
BRONZE_EVENT = StructType([
    StructField("event_id", StringType(), True),
    StructField("event_timestamp", TimestampType(), True),
    StructField("ingested_at", TimestampType(), True),
    StructField("source_table", StringType(), True),
    StructField("business_key", StringType(), True),
    StructField("operation", StringType(), True),
    StructField("payload", StringType(), True),
    StructField("payload_before", StringType(), True),
    StructField("schema_version", LongType(), True),
    StructField("partition_date", DateType(), True),
    StructField("bronze_loaded_at", TimestampType(), True),
])

BRONZE_COLUMNS = [f.name for f in BRONZE_EVENT.fields]

#: Silver: the current state of one entity table.
CURRENT_STATE = StructType([
    StructField("business_key", StringType(), True),
    StructField("operation", StringType(), True),
    StructField("effective_at", TimestampType(), True),
    StructField("payload", StringType(), True),
    StructField("silver_loaded_at", TimestampType(), True),
])

#: Gold: the daily order mart.
ORDERS_DAILY = StructType([
    StructField("order_date", DateType(), True),
    StructField("region", StringType(), True),
    StructField("order_count", LongType(), True),
    StructField("total_amount", DecimalType(38, 9), True),
    StructField("avg_amount", DecimalType(38, 9), True),
    StructField("gold_loaded_at", TimestampType(), True),
])

#: One load-check result, the shape of the validation report.
CHECK_REPORT = StructType([
    StructField("kind", StringType(), False),
    StructField("target_date", DateType(), True),
    StructField("scope", StringType(), False),
    StructField("observed", DoubleType(), True),
    StructField("baseline", DoubleType(), True),
    StructField("threshold", DoubleType(), True),
    StructField("failed", BooleanType(), False),
])

#: Source snapshot of the orders table.
SOURCE_ORDERS = StructType([
    StructField("order_id", LongType(), True),
    StructField("customer_id", LongType(), True),
    StructField("region", StringType(), True),
    StructField("amount", DecimalType(18, 2), True),
    StructField("status", StringType(), True),
    StructField("created_at", TimestampType(), True),
    StructField("updated_at", TimestampType(), True),
])

#: Source snapshot of the payments table.
SOURCE_PAYMENTS = StructType([
    StructField("payment_id", LongType()),
    StructField("order_id", LongType()),
    StructField("amount", DecimalType(18, 2)),
    StructField("method", StringType()),
    StructField("state", StringType()),
    StructField("updated_at", TimestampType()),
])

#: Source snapshot of the customers table.
SOURCE_CUSTOMERS = StructType([
    StructField("customer_id", LongType(), True),
    StructField("full_name", StringType(), True),
    StructField("email", StringType(), True),
    StructField("region", StringType(), True),
    StructField("tier", StringType(), True),
    StructField("updated_at", TimestampType(), True),
])
