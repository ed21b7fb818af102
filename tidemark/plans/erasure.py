"""Erasure of forgotten customers' personal data from the raw table's whole history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import parse_json_document
from tidemark.operators.layers import text_member
from tidemark.schemas import RAW_EVENT
from tidemark.sinks.events import finish_replacing, replace_days

#: Per source table, the payload members that tell who a customer is.
PERSONAL_MEMBERS = {"customers": ("full_name", "email"), "orders": ("notes",)}
PAYLOADS = ("payload_json", "payload_before_json")
KEYS = ["source_table", "business_key"]


@dataclass
class ErasureResult:
    """How many customers are forgotten, and how many rows on how many days were rewritten without their data."""

    customers: int
    rows: int
    days: int


def forgotten_customers(events: DataFrame, source_customers: DataFrame, requests: Sequence[str | int]) -> DataFrame:
    """Ids (``customer``) of customers who asked to be forgotten or whom the source has deleted."""
    asked = events.sparkSession.createDataFrame([(str(r),) for r in requests], "customer string")
    seen = events.where(F.col("source_table") == "customers").select(F.col("business_key").alias("customer"))
    kept = source_customers.select(F.col("customer_id").cast("string").alias("customer"))
    return seen.distinct().join(kept, "customer", "left_anti").union(asked).distinct()


def _rows_about(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Keys of all source rows about the customers: their own, and orders that ever named them."""
    named = F.array(*[text_member(parse_json_document(F.col(c)), "customer_id") for c in PAYLOADS])
    orders = events.where(F.col("source_table") == "orders").select("business_key", F.explode(named).alias("customer"))
    return customers.select(F.lit("customers").alias("source_table"), F.col("customer").alias("business_key")).union(
        orders.join(customers, "customer", "left_semi").select(F.lit("orders"), "business_key").distinct())


def _without(text: Column, names: Sequence[str]) -> Column:
    """A JSON text without the named top-level members; ``{}`` if it cannot be read, as it may hide them."""
    document = parse_json_document(text)
    members = F.try_variant_get(document, "$", "map<string,variant>")
    personal = F.exists(F.map_keys(members), lambda name: name.isin(*names))
    return F.when(text.isNotNull() & document.isNull(), "{}").when(
        personal, F.to_json(F.map_filter(members, lambda name, _: ~name.isin(*names)))).otherwise(text)


def forget_customers(spark: SparkSession, path: str, staging_path: str, source_customers: DataFrame,
                     requests: Sequence[str | int] = ()) -> ErasureResult:
    """Remove the personal data of forgotten customers from the raw table at ``path``; keep rows, keys and amounts.

    Only days that hold such data are rewritten, and their old files are deleted. A second run
    finds nothing to rewrite. Allow no other writer meanwhile.
    """
    finish_replacing(spark, path, staging_path, schema=RAW_EVENT)
    events = spark.read.schema(RAW_EVENT).parquet(path)
    # both are read again after the table has changed, so they are cut from it
    customers = forgotten_customers(events, source_customers, requests).checkpoint()
    subjects = _rows_about(events, customers).withColumn("_subject", F.lit(True)).checkpoint()

    def erased(column: str) -> Column:
        text = F.col(column)
        for table, names in PERSONAL_MEMBERS.items():
            text = F.when(F.col("_subject") & (F.col("source_table") == table), _without(F.col(column), names)).otherwise(text)
        return text

    marked = events.where(F.col("source_table").isin(*PERSONAL_MEMBERS)).join(subjects, KEYS)
    changes = ~(erased(PAYLOADS[0]).eqNullSafe(F.col(PAYLOADS[0])) & erased(PAYLOADS[1]).eqNullSafe(F.col(PAYLOADS[1])))
    # one small row for each day
    days = {r[0]: r[1] for r in marked.where(changes).groupBy("partition_date").count().collect()}
    if days:
        touched = events.where(F.col("partition_date").isin(list(days))).join(subjects, KEYS, "left")
        clean = touched.withColumns({c: erased(c) for c in PAYLOADS}).select(*events.columns)
        replace_days(clean, path, staging_path, schema=RAW_EVENT)
    return ErasureResult(customers.count(), sum(days.values()), len(days))
