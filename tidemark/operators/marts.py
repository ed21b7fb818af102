"""Business marts over the change log: order settlement and daily stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import field, json_kind, parse_json_document
from tidemark.functions.timestamps import utc_date
from tidemark.operators.decode import integer_value
from tidemark.operators.layers import decimal_member, text_member
from tidemark.operators.state import current_state

MONEY = "decimal(38,9)"


def order_settlement(events: DataFrame) -> DataFrame:
    """What each order costs, what was authorized, captured and refunded for it, and the balance.

    Orders without payments and payments without an order stay in; payments that name no order share one row.
    Orders and payments are stacked and aggregated once instead of joined, so that
    many payments under one order id, or under none, are summed before the shuffle.
    """
    current = current_state(events.where(F.col("source_table").isin("orders", "payments")),
                            carry=("event_id", "operation", "event_timestamp", "payload_json"))
    rows = current.withColumn("_doc", parse_json_document(F.col("payload_json")))
    doc, is_order = F.col("_doc"), F.col("source_table") == "orders"
    stacked = rows.select(
        is_order.alias("_is_order"), F.when(is_order, F.col("business_key")).otherwise(text_member(doc, "order_id")).alias("order_id"),
        text_member(doc, "status").alias("_status"), text_member(doc, "state").alias("_state"),
        decimal_member(doc, "amount").alias("_amount"))

    def paid(state: str) -> Column:
        of_state = F.when(~F.col("_is_order") & (F.col("_state") == state), F.col("_amount"))
        return F.coalesce(F.sum(of_state), F.lit(0)).cast(MONEY).alias(f"{state}_amount")

    out = stacked.groupBy("order_id").agg(
        F.max(F.when(F.col("_is_order"), F.col("_status"))).alias("order_status"),
        F.max(F.when(F.col("_is_order"), F.col("_amount"))).alias("order_amount"),
        F.count_if(~F.col("_is_order")).alias("payments"),
        paid("authorized"), paid("captured"), paid("refunded"))
    owed = F.coalesce(F.col("order_amount"), F.lit(0).cast(MONEY))
    return out.withColumn("balance", (F.col("captured_amount") - owed).cast(MONEY))


def daily_stock(events: DataFrame) -> DataFrame:
    """Units on hand and reserved of every stock code at the end of every UTC day up to the last change.

    Only the last change of a code and day leaves the first aggregate, combined before the shuffle; each is then
    repeated for the days until the code's next change. A deleted code has no rows until it comes back.
    """
    stock = events.where(F.col("source_table") == "inventory").withColumn("_day", utc_date(F.col("event_timestamp")))
    closing = stock.groupBy("business_key", "_day").agg(F.max_by(
        F.struct("event_timestamp", "operation", "payload_json"), F.struct("event_timestamp", "event_id")).alias("_last"))
    next_day = F.lead("_day").over(Window.partitionBy("business_key").orderBy("_day"))
    final_day = stock.agg(F.max("_day")).scalar()
    spans = closing.select("business_key", "_day", F.coalesce(F.date_sub(next_day, 1), final_day).alias("_until"), "_last.*") \
        .where(F.col("operation") != "delete").withColumn("_doc", parse_json_document(F.col("payload_json")))

    def units(name: str) -> Column:
        value = field(F.col("_doc"), name)
        return integer_value(value, json_kind(value)).alias(name)

    read = spans.select("_day", "_until", F.col("business_key").alias("sku"), text_member(F.col("_doc"), "warehouse").alias("warehouse"),
                        units("on_hand"), units("reserved"), F.col("event_timestamp").alias("changed_at"))
    return read.select(F.explode(F.sequence("_day", "_until")).alias("stock_date"),
                       "sku", "warehouse", "on_hand", "reserved", "changed_at")
