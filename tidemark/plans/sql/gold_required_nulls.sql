-- null counts of the gold columns that must be filled: order_date, region, order_count, total_amount
WITH ranked AS (
  SELECT business_key, operation, event_timestamp AS effective_at,
         CASE WHEN json_valid(payload_json) THEN payload_json END AS payload,
         row_number() OVER (PARTITION BY business_key ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events WHERE source_table = 'orders'
), typed AS (
  SELECT CAST(timezone('UTC', effective_at) AS DATE) AS order_date,
         CASE WHEN json_type(payload, '$.region') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.region') END AS region,
         CASE WHEN json_type(payload, '$.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 9)) END AS amount
  FROM ranked WHERE rn = 1 AND operation <> 'delete'
), gold AS (
  SELECT order_date, region, count(*) AS order_count, sum(amount) AS total_amount FROM typed GROUP BY 1, 2
)
SELECT column_name, null_rows, null_rows > 0 AS failed FROM (
  SELECT 'order_date' AS column_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_rows FROM gold
  UNION ALL SELECT 'region', CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) FROM gold
  UNION ALL SELECT 'order_count', CAST(count(*) FILTER (WHERE order_count IS NULL) AS BIGINT) FROM gold
  UNION ALL SELECT 'total_amount', CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) FROM gold
)
