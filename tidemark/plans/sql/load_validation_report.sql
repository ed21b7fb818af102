-- post-load validation of 2026-03-20 at 2026-03-21 06:00 UTC: volume, duplicate and exact freshness checks
WITH daily AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS cnt FROM raw_events GROUP BY 1
), vol AS (
  SELECT CAST(coalesce((SELECT sum(cnt) FROM daily WHERE day = DATE '2026-03-20'), 0) AS DOUBLE) AS n,
         CAST((SELECT avg(cnt) FROM daily WHERE day BETWEEN DATE '2026-03-13' AND DATE '2026-03-19') AS DOUBLE) AS avg_n
), dup AS (
  SELECT count(*) AS duplicate_count FROM (
    SELECT event_id FROM raw_events WHERE CAST(timezone('UTC', event_timestamp) AS DATE) = DATE '2026-03-20'
    GROUP BY event_id HAVING count(*) > 1)
), lagged AS (
  SELECT CAST(trunc((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 60000000.0) AS BIGINT) AS lag
  FROM raw_events
  WHERE ingested_at >= TIMESTAMPTZ '2026-03-21 05:00:00+00' AND ingested_at <= TIMESTAMPTZ '2026-03-21 06:00:00+00'
), ranked AS (
  SELECT lag, row_number() OVER (ORDER BY lag) AS r, count(*) OVER () AS total FROM lagged
), fresh AS (
  SELECT (SELECT lag FROM ranked WHERE r = CAST(ceil(0.95 * total) AS BIGINT)) AS p95
)
SELECT 'row_count_deviation' AS kind, DATE '2026-03-20' AS target_date, 'all' AS scope, n AS observed,
       avg_n AS baseline, CAST(0.30 AS DOUBLE) AS threshold,
       coalesce(CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END > 0.30, false) AS failed
FROM vol
UNION ALL
SELECT 'duplicate_event_ids', DATE '2026-03-20', 'all', CAST(duplicate_count AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(0 AS DOUBLE), duplicate_count > 0
FROM dup
UNION ALL
SELECT 'stale_pipeline', DATE '2026-03-20', 'all', CAST(p95 AS DOUBLE), CAST(NULL AS DOUBLE), CAST(30 AS DOUBLE),
       coalesce(p95 > 30, false)
FROM fresh
