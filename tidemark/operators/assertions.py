"""Data-quality assertions run after each layer load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``copies``; empty means pass.

    Null key parts compare equal, as grouping does.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def not_null_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_rows`` and ``failed``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
                     for c in columns])
    return counts.select(F.inline(rows)).withColumn("failed", F.col("null_rows") > 0)


def assertion_summary(df: DataFrame, keys: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Both assertions in one pass: one row with ``unique_violations`` and ``<col>_nulls``.

    One aggregate per key value (combined map-side) counts copies and nulls,
    a second sums them; a table is scanned once for both checks.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(required)])
    return per_key.agg(
        F.count_if(F.col("_copies") > 1).cast("bigint").alias("unique_violations"),
        *[F.coalesce(F.sum(f"_n_{i}"), F.lit(0)).cast("bigint").alias(f"{c}_nulls")
          for i, c in enumerate(required)])


#: Assertions of each layer: unique key and required (not-null) columns.
LAYER_ASSERTIONS = {
    "bronze": (("event_id",), ("event_id", "event_timestamp", "source_table", "business_key", "operation")),
    "silver": (("business_key",), ("business_key", "effective_at")),
    "gold": (("order_date", "region"), ("order_date", "region", "order_count", "total_amount")),
}
