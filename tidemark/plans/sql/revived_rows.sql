-- rows deleted at some point whose newest change is not a delete
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, business_key
                               ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events
), deletes AS (
  SELECT source_table, business_key, max(event_timestamp) AS last_deleted_at
  FROM raw_events WHERE operation = 'delete' GROUP BY 1, 2
)
SELECT r.source_table, r.business_key, d.last_deleted_at, r.event_timestamp AS effective_at, r.operation
FROM ranked r JOIN deletes d USING (source_table, business_key)
WHERE r.rn = 1 AND r.operation <> 'delete'
