"""Results do not depend on the session time zone: days and hours are UTC."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import reports


def _fingerprint(df):
    cols = [F.unix_micros(F.col(f.name)).cast("string") if f.dataType.simpleString() == "timestamp"
            else F.col(f.name).cast("string") for f in df.schema.fields]
    return sorted(tuple("\0" if v is None else v for v in r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("report", [reports.orders_daily, reports.row_count_backtest,
                                    reports.freshness_by_hour, reports.canonical_backfill_lines,
                                    reports.lww_windowed, reports.partition_date_mismatch])
def test_report_is_the_same_in_any_session_zone(spark, sf001, report):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _fingerprint(report(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
        other = _fingerprint(report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc == other
