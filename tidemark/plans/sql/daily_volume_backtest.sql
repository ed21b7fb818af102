-- volume check for every date from the first to the last event day
WITH daily AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS cnt
  FROM raw_events GROUP BY 1
), dates AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS target_date
  FROM daily
), summary AS (
  SELECT d.target_date,
         CAST(coalesce((SELECT sum(cnt) FROM daily WHERE day = d.target_date), 0) AS BIGINT) AS n,
         CAST((SELECT avg(cnt) FROM daily
               WHERE day BETWEEN d.target_date - 7 AND d.target_date - 1) AS DOUBLE) AS avg_n
  FROM dates d
)
SELECT target_date, n, avg_n,
       CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END AS deviation_pct,
       CAST(0.30 AS DOUBLE) AS threshold,
       coalesce(CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END > 0.30, false) AS failed
FROM summary
