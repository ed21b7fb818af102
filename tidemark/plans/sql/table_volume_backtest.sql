-- per-table volume check for every date of the history
WITH daily AS (
  SELECT source_table, CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS cnt
  FROM raw_events GROUP BY 1, 2
), span AS (
  SELECT min(day) AS lo, max(day) AS hi FROM daily
), dates AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS target_date FROM span
), pairs AS (
  SELECT DISTINCT x.target_date, d.source_table
  FROM dates x JOIN daily d ON d.day BETWEEN x.target_date - 7 AND x.target_date
), summary AS (
  SELECT p.target_date, p.source_table,
         CAST(coalesce((SELECT sum(cnt) FROM daily d
                        WHERE d.source_table = p.source_table AND d.day = p.target_date), 0) AS BIGINT) AS n,
         CAST((SELECT avg(cnt) FROM daily d WHERE d.source_table = p.source_table
               AND d.day BETWEEN p.target_date - 7 AND p.target_date - 1) AS DOUBLE) AS avg_n
  FROM pairs p
)
SELECT target_date, source_table, n, avg_n,
       CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END AS deviation_pct,
       CAST(0.40 AS DOUBLE) AS threshold,
       coalesce(CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END > 0.40, false) AS failed
FROM summary
