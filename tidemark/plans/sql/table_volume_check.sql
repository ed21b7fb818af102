-- per-table volume check for 2026-03-25 with a 40% tolerance
WITH daily AS (
  SELECT source_table, CAST(timezone('UTC', event_timestamp) AS DATE) AS day, count(*) AS cnt
  FROM raw_events GROUP BY 1, 2
), tables AS (
  SELECT DISTINCT source_table FROM daily
  WHERE day BETWEEN DATE '2026-03-25' - 7 AND DATE '2026-03-25'
), summary AS (
  SELECT DATE '2026-03-25' AS target_date, t.source_table,
         CAST(coalesce((SELECT sum(cnt) FROM daily d
                        WHERE d.source_table = t.source_table AND d.day = DATE '2026-03-25'), 0) AS BIGINT) AS n,
         CAST((SELECT avg(cnt) FROM daily d WHERE d.source_table = t.source_table
               AND d.day BETWEEN DATE '2026-03-25' - 7 AND DATE '2026-03-25' - 1) AS DOUBLE) AS avg_n
  FROM tables t
)
SELECT target_date, source_table, n, avg_n,
       CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END AS deviation_pct,
       CAST(0.40 AS DOUBLE) AS threshold,
       coalesce(CASE WHEN avg_n > 0 THEN abs(n - avg_n) / avg_n END > 0.40, false) AS failed
FROM summary
