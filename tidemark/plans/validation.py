"""Post-load validation: volume, duplicate and freshness checks in one report.

The three checks share one pruned scan: rows whose event time lies in the
target day or its seven-day baseline, or whose ingestion time lies in the
last hour. The report is always returned -- never a bare success -- and one
alert record is built for each failed check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.checks import (
    BASELINE_DAYS, FRESHNESS_MINUTES, ROW_COUNT_THRESHOLD, duplicate_check, freshness_check,
    row_count_check,
)


def utc_instant(value) -> dt.datetime:
    """A datetime or ISO text as an aware UTC instant (naive means UTC)."""
    out = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return out if out.tzinfo else out.replace(tzinfo=dt.timezone.utc)


def default_target_date(now) -> dt.date:
    """Yesterday relative to ``now`` (UTC)."""
    return (utc_instant(now).astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()


def validation_scope(events: DataFrame, target_date: dt.date, now: dt.datetime) -> DataFrame:
    """The only rows any of the three checks reads (one scan, pushed down)."""
    lo = dt.datetime.combine(target_date - dt.timedelta(days=BASELINE_DAYS), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(target_date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    in_days = (F.col("event_timestamp") >= F.lit(lo)) & (F.col("event_timestamp") < F.lit(hi))
    in_hour = (F.col("ingested_at") >= F.lit(now - dt.timedelta(hours=1))) & (F.col("ingested_at") <= F.lit(now))
    return events.where(in_days | in_hour).select("event_id", "event_timestamp", "ingested_at")


def validation_report(events: DataFrame, now, target_date=None,
                      row_threshold: float = ROW_COUNT_THRESHOLD,
                      freshness_minutes: int = FRESHNESS_MINUTES) -> tuple[DataFrame, DataFrame]:
    """``(report, alerts)``.

    ``report`` has one row per check: ``kind, target_date, scope, observed,
    baseline, threshold, failed``. ``alerts`` has ``kind, alert_json`` for
    each failed check.
    """
    now_ts = utc_instant(now)
    target = dt.date.fromisoformat(str(target_date)) if target_date else default_target_date(now_ts)
    scoped = validation_scope(events, target, now_ts)
    volume = row_count_check(scoped, target, row_threshold)
    dups = duplicate_check(scoped, target)
    fresh = freshness_check(scoped, now_ts, freshness_minutes, exact=True)
    date_text = F.lit(target.isoformat())
    parts = [
        volume.select(
            F.lit("row_count_deviation").alias("kind"),
            F.col("n").cast("double").alias("observed"), F.col("avg_n").alias("baseline"),
            F.col("threshold").cast("double").alias("threshold"), "failed",
            F.to_json(F.struct(F.lit("row_count_deviation").alias("kind"), date_text.alias("date"),
                               "n", "avg_n", "deviation_pct", "threshold")).alias("alert_json")),
        dups.select(
            F.lit("duplicate_event_ids").alias("kind"),
            F.col("duplicate_count").cast("double").alias("observed"),
            F.lit(None).cast("double").alias("baseline"), F.lit(0.0).alias("threshold"), "failed",
            F.to_json(F.struct(F.lit("duplicate_event_ids").alias("kind"), date_text.alias("date"),
                               "duplicate_count")).alias("alert_json")),
        fresh.select(
            F.lit("stale_pipeline").alias("kind"),
            F.col("p95_minutes").cast("double").alias("observed"),
            F.lit(None).cast("double").alias("baseline"),
            F.col("threshold").cast("double").alias("threshold"), "failed",
            F.to_json(F.struct(F.lit("stale_pipeline").alias("kind"), "p95_minutes",
                               "threshold")).alias("alert_json")),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    report = both.select("kind", F.lit(target).alias("target_date"), F.lit("all").alias("scope"),
                         "observed", "baseline", "threshold", "failed", "alert_json")
    return (report.drop("alert_json"),
            report.where("failed").select("kind", "alert_json"))
