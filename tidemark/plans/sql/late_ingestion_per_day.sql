-- per partition day, raw rows ingested at least 24 hours after their event time
SELECT partition_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT event_id) AS BIGINT) AS events,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 3600000000) AS BIGINT) AS max_delay_hours
FROM raw_events
WHERE epoch_us(ingested_at) - epoch_us(event_timestamp) >= 24 * 3600000000
GROUP BY partition_date
