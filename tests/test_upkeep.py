"""Event ledger, live gold, compaction, checksum tree and stored lag summaries on small made-up tables."""

import datetime as dt
import random

from pyspark.sql import functions as F
from tidemark.operators.layers import daily_rollup, entity_current_state
from tidemark.operators.service_level import hourly_lags, lag_percentile, rolling_service_level
from tidemark.plans.ingest import as_instant
from tidemark.schemas import BRONZE_EVENT, ORDERS_DAILY, RAW_EVENT
from tidemark.sinks.batches import publish_batch, read_batches
from tidemark.sinks.events import write_clustered
from tidemark.sinks.ledger import EventLedger
from tidemark.streaming.gold import STATE, changed_orders, start_gold_load

T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)


def event(event_id, day, key="1", operation="update", region="north", amount=5, lag=0, schema=RAW_EVENT):
    """A made-up order change ``day`` days after T0."""
    at = T0 + dt.timedelta(days=day)
    row = (event_id, at, at + dt.timedelta(minutes=lag), "orders", key, operation,
           f'{{"amount":{amount},"region":"{region}"}}', None, 1, at.date())
    return row if schema is RAW_EVENT else (*row, T0)


def test_an_id_under_two_days_is_stored_once(spark, tmp_path):
    ledger = EventLedger(spark, f"{tmp_path}/ids", f"{tmp_path}/table", RAW_EVENT, buckets=4)
    assert ledger.append(spark.createDataFrame([event("a", 0), event("b", 0)], RAW_EVENT)) == 2
    assert ledger.append(spark.createDataFrame([event("a", 1), event("c", 1)], RAW_EVENT)) == 1
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ledger.unseen(spark.range(9).select(F.col("id").cast("string").alias("event_id")))
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count("Exchange") == 1, "only the new rows are shuffled, not the ledger"


def test_what_is_stored_stays_off_the_driver(spark, tmp_path):
    ledger = EventLedger(spark, f"{tmp_path}/ids", f"{tmp_path}/table", RAW_EVENT, buckets=4)
    ledger.append(spark.createDataFrame([event("a", 0)], RAW_EVENT))
    events = spark.createDataFrame([event("b", 1, schema=BRONZE_EVENT)], BRONZE_EVENT)
    state = spark.createDataFrame([], STATE)
    for rows in (ledger.unseen(events), changed_orders(state, events)):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_a_load_that_died_before_its_ids_were_entered_is_completed(spark, tmp_path):
    ledger = EventLedger(spark, f"{tmp_path}/ids", f"{tmp_path}/table", RAW_EVENT, buckets=4)
    ledger.append(spark.createDataFrame([event("a", 0)], RAW_EVENT))
    rows = spark.createDataFrame([event("b", 1), event("c", 2)], RAW_EVENT)
    ledger._note([(T0 + dt.timedelta(days=d)).date() for d in (1, 2)])
    write_clustered(rows.where("event_id = 'b'"), f"{tmp_path}/table", partition_col="partition_date")
    assert ledger.append(rows) == 1
    assert sorted(r.event_id for r in spark.read.parquet(f"{tmp_path}/table").collect()) == ["a", "b", "c"]


def test_a_batch_is_published_once(spark, tmp_path):
    assert publish_batch(spark.range(3), f"{tmp_path}/out", 7) and not publish_batch(spark.range(5), f"{tmp_path}/out", 7)
    assert read_batches(spark, f"{tmp_path}/out", "id bigint").where("batch = 7").count() == 3
    assert read_batches(spark, f"{tmp_path}/none", "id bigint").count() == 0


def test_live_gold_equals_a_rebuild_after_every_batch(spark, tmp_path):
    r, seen = random.Random(5), []
    for n in range(5):
        new = [event(f"{n}-{i}", r.randint(0, 4), str(r.randint(1, 6)), r.choice(["insert", "update", "update", "delete"]),
                     r.choice(["north", "south"]), r.randint(1, 9), schema=BRONZE_EVENT) for i in range(6)]
        seen += new
        if n == 3:
            new += seen[:4]  # delivered twice
        rows = spark.createDataFrame(new, BRONZE_EVENT).withColumnRenamed("payload_json", "payload")
        rows.write.mode("append").partitionBy("partition_date").parquet(f"{tmp_path}/bronze")
        start_gold_load(spark, f"{tmp_path}/bronze", f"{tmp_path}/gold", f"{tmp_path}/checkpoint", now="2026-04-01").awaitTermination()
        silver = entity_current_state(spark.createDataFrame(seen, BRONZE_EVENT), "orders", payload_col="payload")
        full = daily_rollup(silver, loaded_at=as_instant("2026-04-01"))
        gold = spark.read.schema(ORDERS_DAILY).parquet(f"{tmp_path}/gold").select(*full.columns)
        assert sorted(map(str, gold.collect())) == sorted(map(str, full.collect()))
    # a change that loses to a newer one touches no file
    spark.createDataFrame([event("old", -9, seen[0][4], schema=BRONZE_EVENT)], BRONZE_EVENT).write.mode("append") \
        .partitionBy("partition_date").parquet(f"{tmp_path}/bronze")
    files = _files(tmp_path / "gold")
    start_gold_load(spark, f"{tmp_path}/bronze", f"{tmp_path}/gold", f"{tmp_path}/checkpoint", now="2026-04-01").awaitTermination()
    assert _files(tmp_path / "gold") == files


def _files(folder):
    return sorted(str(f) for f in folder.rglob("*.parquet"))


def test_any_span_is_answered_from_hourly_sketches(spark):
    r = random.Random(3)
    lags = [(day, int(r.expovariate(0.02))) for day in range(10) for _ in range(3000)]
    events = spark.createDataFrame([event(str(i), day, lag=lag) for i, (day, lag) in enumerate(lags)], RAW_EVENT)
    summaries = hourly_lags(events)
    found = lag_percentile(summaries, "source_table").first()
    exact = sorted(lag for _, lag in lags)
    assert exact[int(0.94 * len(exact))] <= found.minutes <= exact[int(0.96 * len(exact))] and found.rows == len(exact)
    assert rolling_service_level(summaries).where("failed").count() > 0
