-- orders missing on one side, or present on both with a different amount, status or region
WITH ranked AS (
  SELECT business_key, operation,
         CASE WHEN json_valid(payload_json) THEN payload_json END AS payload,
         row_number() OVER (PARTITION BY business_key ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events WHERE source_table = 'orders'
), target AS (
  SELECT business_key AS order_id,
         CAST(round(CASE WHEN json_type(payload, '$.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 9)) END, 2)
              AS DECIMAL(18, 2)) AS amount,
         CASE WHEN json_type(payload, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.status') END AS status,
         CASE WHEN json_type(payload, '$.region') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.region') END AS region
  FROM ranked WHERE rn = 1 AND operation <> 'delete'
), source AS (
  SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(amount AS DECIMAL(18, 2)) AS amount, status, region
  FROM source_orders
)
SELECT coalesce(s.order_id, t.order_id) AS order_id,
       CASE WHEN t.order_id IS NULL THEN 'missing_in_target'
            WHEN s.order_id IS NULL THEN 'missing_in_source'
            ELSE 'different' END AS issue,
       s.amount AS source_amount, t.amount AS target_amount, s.status AS source_status, t.status AS target_status
FROM source s FULL OUTER JOIN target t ON s.order_id = t.order_id
WHERE s.order_id IS NULL OR t.order_id IS NULL
   OR s.amount IS DISTINCT FROM t.amount OR s.status IS DISTINCT FROM t.status OR s.region IS DISTINCT FROM t.region
