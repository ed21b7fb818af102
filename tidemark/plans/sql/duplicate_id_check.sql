-- number of event ids seen more than once on 2026-03-20
SELECT DATE '2026-03-20' AS target_date, CAST(count(*) AS BIGINT) AS duplicate_count, count(*) > 0 AS failed
FROM (
  SELECT event_id FROM raw_events
  WHERE CAST(timezone('UTC', event_timestamp) AS DATE) = DATE '2026-03-20'
  GROUP BY event_id HAVING count(*) > 1
)
