-- raw rows stored under a partition day other than the UTC date of their event time
SELECT partition_date, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM raw_events
WHERE partition_date <> CAST(timezone('UTC', event_timestamp) AS DATE)
GROUP BY 1, 2
