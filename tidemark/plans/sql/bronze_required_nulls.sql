-- null counts of the columns bronze requires
SELECT column_name, null_rows, null_rows > 0 AS failed FROM (
  SELECT 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_rows FROM raw_events
  UNION ALL SELECT 'event_timestamp', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) FROM raw_events
  UNION ALL SELECT 'source_table', CAST(count(*) FILTER (WHERE source_table IS NULL) AS BIGINT) FROM raw_events
  UNION ALL SELECT 'business_key', CAST(count(*) FILTER (WHERE business_key IS NULL) AS BIGINT) FROM raw_events
  UNION ALL SELECT 'operation', CAST(count(*) FILTER (WHERE operation IS NULL) AS BIGINT) FROM raw_events
)
