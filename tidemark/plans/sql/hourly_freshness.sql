-- per UTC hour of ingestion: rows, exact p95 lag and maximum lag in whole minutes
WITH lagged AS (
  SELECT date_trunc('hour', timezone('UTC', ingested_at)) AS hour_start,
         CAST(trunc((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 60000000.0) AS BIGINT) AS lag
  FROM raw_events
), ranked AS (
  SELECT hour_start, lag,
         row_number() OVER (PARTITION BY hour_start ORDER BY lag) AS r,
         count(*) OVER (PARTITION BY hour_start) AS n
  FROM lagged
)
SELECT hour_start, CAST(max(n) AS BIGINT) AS rows,
       CAST(max(CASE WHEN r = CAST(ceil(0.95 * n) AS BIGINT) THEN lag END) AS BIGINT) AS p95_minutes,
       CAST(max(lag) AS BIGINT) AS max_minutes,
       max(CASE WHEN r = CAST(ceil(0.95 * n) AS BIGINT) THEN lag END) > 30 AS failed
FROM ranked GROUP BY hour_start
