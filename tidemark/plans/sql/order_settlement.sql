-- per order id: what the order costs against its payments by state, with the balance captured minus ordered
WITH ranked AS (
  SELECT source_table, business_key, operation, CASE WHEN json_valid(payload_json) THEN payload_json END AS payload,
         row_number() OVER (PARTITION BY source_table, business_key ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events WHERE source_table IN ('orders', 'payments')
), live AS (
  SELECT source_table, business_key,
         CASE WHEN json_type(payload, '$.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 9)) END AS amount,
         CASE WHEN json_type(payload, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.status') END AS status,
         CASE WHEN json_type(payload, '$.state') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.state') END AS state,
         CASE WHEN json_type(payload, '$.order_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.order_id') END AS paid_order
  FROM ranked WHERE rn = 1 AND operation <> 'delete'
), paid AS (
  SELECT paid_order, count(*) AS payments,
         coalesce(sum(amount) FILTER (WHERE state = 'authorized'), 0) AS authorized,
         coalesce(sum(amount) FILTER (WHERE state = 'captured'), 0) AS captured,
         coalesce(sum(amount) FILTER (WHERE state = 'refunded'), 0) AS refunded
  FROM live WHERE source_table = 'payments' GROUP BY paid_order
), placed AS (
  SELECT business_key, status, amount FROM live WHERE source_table = 'orders'
)
SELECT coalesce(business_key, paid_order) AS order_id, status AS order_status, amount AS order_amount,
       CAST(coalesce(payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(authorized, 0) AS DECIMAL(38, 9)) AS authorized_amount,
       CAST(coalesce(captured, 0) AS DECIMAL(38, 9)) AS captured_amount,
       CAST(coalesce(refunded, 0) AS DECIMAL(38, 9)) AS refunded_amount,
       CAST(coalesce(captured, 0) - coalesce(amount, 0) AS DECIMAL(38, 9)) AS balance
FROM placed FULL JOIN paid ON business_key = paid_order
