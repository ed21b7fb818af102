-- (order_date, region) pairs held by more than one gold row: by construction none
WITH ranked AS (
  SELECT business_key, operation, event_timestamp AS effective_at,
         CASE WHEN json_valid(payload_json) THEN payload_json END AS payload,
         row_number() OVER (PARTITION BY business_key ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events WHERE source_table = 'orders'
), gold AS (
  SELECT CAST(timezone('UTC', effective_at) AS DATE) AS order_date,
         CASE WHEN json_type(payload, '$.region') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.region') END AS region
  FROM ranked WHERE rn = 1 AND operation <> 'delete'
  GROUP BY 1, 2
)
SELECT order_date, region, CAST(count(*) AS BIGINT) AS copies FROM gold GROUP BY 1, 2 HAVING count(*) > 1
