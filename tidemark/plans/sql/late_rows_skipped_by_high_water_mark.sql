-- per partition day, raw rows a high-water-mark load (first run: ingested before 2026-03-16) skips
WITH first_run AS (
  SELECT * FROM raw_events WHERE ingested_at < TIMESTAMPTZ '2026-03-16 00:00:00+00'
), mark AS (
  SELECT coalesce(max(event_timestamp), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hwm FROM first_run
)
SELECT partition_date, CAST(count(*) AS BIGINT) AS skipped_rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS skipped_events
FROM raw_events r, mark
WHERE r.event_id NOT IN (SELECT event_id FROM first_run) AND r.event_timestamp <= mark.hwm
GROUP BY partition_date
