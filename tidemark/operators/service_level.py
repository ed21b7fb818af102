"""Ingestion lag over any span of hours from small stored summaries.

Each hour of ingestion and source table is summed up once in a KLL sketch, a few kilobytes
whatever the number of rows. Sketches merge, so the percentile of any span comes from its hours' sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_date, utc_hour, whole_minutes_between
from tidemark.operators.checks import FRESHNESS_MINUTES

#: Size of the sketches. A percentile's rank is off by under 0.35 % of the rows, in 99 of 100 cases.
SKETCH_SIZE = 1500


def hourly_lags(events: DataFrame, ts_col: str = "event_timestamp", ingested_col: str = "ingested_at") -> DataFrame:
    """Per hour of ingestion and source table: ``rows`` and a sketch of their ``lags`` in whole minutes."""
    lag = whole_minutes_between(F.col(ts_col), F.col(ingested_col))
    return events.groupBy(utc_hour(F.col(ingested_col)).alias("hour"), "source_table").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_bigint(lag.cast("bigint"), F.lit(SKETCH_SIZE)).alias("lags"))


def lag_percentile(summaries: DataFrame, *by: str, fraction: float = 0.95) -> DataFrame:
    """``rows`` and the lag at ``fraction`` for each group of :func:`hourly_lags`, from the sketches alone."""
    merged = F.kll_merge_agg_bigint("lags", F.lit(SKETCH_SIZE))
    return summaries.groupBy(*by).agg(F.sum("rows").alias("rows"), F.kll_sketch_get_quantile_bigint(
        merged, F.lit(float(fraction))).alias("minutes"))


def rolling_service_level(summaries: DataFrame, days: int = 7, threshold: int = FRESHNESS_MINUTES) -> DataFrame:
    """Per day and source table, the 95th percentile of the lag over that day and the ``days - 1`` before.

    Days run from the first to the last with ingested rows; ``failed`` tells whether the percentile is above ``threshold`` minutes.
    """
    dated = summaries.withColumn("day", utc_date(F.col("hour")))
    last = dated.agg(F.max("day")).scalar()
    spans = dated.withColumn("as_of", F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), last))))
    return lag_percentile(spans, "as_of", "source_table").select(
        "as_of", "source_table", "rows", F.col("minutes").alias("p95_minutes"), (F.col("minutes") > threshold).alias("failed"))
