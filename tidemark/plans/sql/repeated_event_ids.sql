-- event ids held by more than one raw (bronze) row
SELECT event_id, CAST(count(*) AS BIGINT) AS copies FROM raw_events GROUP BY event_id HAVING count(*) > 1
