-- rows whose newest change (event time, then event id) is a delete
SELECT source_table, business_key, event_timestamp AS deleted_at, event_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table, business_key
                               ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events
) WHERE rn = 1 AND operation = 'delete'
