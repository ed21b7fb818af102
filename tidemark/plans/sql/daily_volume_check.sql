-- volume check for 2026-03-20: target-day rows vs mean of the previous seven days that have rows
WITH daily AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS cnt
  FROM raw_events GROUP BY 1
), summary AS (
  SELECT DATE '2026-03-20' AS target_date,
         CAST(coalesce((SELECT sum(cnt) FROM daily WHERE day = DATE '2026-03-20'), 0) AS BIGINT) AS n,
         CAST((SELECT avg(cnt) FROM daily
               WHERE day BETWEEN DATE '2026-03-20' - 7 AND DATE '2026-03-20' - 1) AS DOUBLE) AS avg_n
)
SELECT target_date, n, avg_n,
       CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END AS deviation_pct,
       CAST(0.30 AS DOUBLE) AS threshold,
       coalesce(CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END > 0.30, false) AS failed
FROM summary
