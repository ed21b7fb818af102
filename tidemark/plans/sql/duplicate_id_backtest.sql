-- duplicate check for every date from the first to the last event day
WITH per_id AS (
  SELECT CAST(timezone('UTC', event_timestamp) AS DATE) AS day, event_id, count(*) AS c
  FROM raw_events GROUP BY 1, 2
), span AS (SELECT min(day) AS lo, max(day) AS hi FROM per_id),
dates AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS target_date FROM span)
SELECT d.target_date,
       CAST(count(p.event_id) AS BIGINT) AS duplicate_count,
       count(p.event_id) > 0 AS failed
FROM dates d LEFT JOIN per_id p ON p.day = d.target_date AND p.c > 1
GROUP BY d.target_date
