-- exact p95 ingestion lag (minutes, rank ceil(0.95 n)) of rows ingested in the hour to 2026-03-14 06:00 UTC
WITH lagged AS (
  SELECT CAST(trunc((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 60000000.0) AS BIGINT) AS lag
  FROM raw_events
  WHERE ingested_at >= TIMESTAMPTZ '2026-03-14 05:00:00+00' AND ingested_at <= TIMESTAMPTZ '2026-03-14 06:00:00+00'
), ranked AS (
  SELECT lag, row_number() OVER (ORDER BY lag) AS r, count(*) OVER () AS n FROM lagged
), stats AS (
  SELECT (SELECT count(*) FROM lagged) AS rows,
         (SELECT lag FROM ranked WHERE r = CAST(ceil(0.95 * n) AS BIGINT)) AS p95
)
SELECT TIMESTAMP '2026-03-14 06:00:00' AS checked_at, CAST(rows AS BIGINT) AS rows,
       CAST(p95 AS BIGINT) AS p95_minutes, CAST(30 AS BIGINT) AS threshold,
       coalesce(p95 > 30, false) AS failed
FROM stats
