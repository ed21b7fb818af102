-- gold: per UTC day of the latest change and payload region, current orders' count, total and mean amount
WITH ranked AS (
  SELECT business_key, operation, event_timestamp AS effective_at,
         CASE WHEN json_valid(payload_json) THEN payload_json END AS payload,
         row_number() OVER (PARTITION BY business_key ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events WHERE source_table = 'orders'
), live AS (
  SELECT * FROM ranked WHERE rn = 1 AND operation <> 'delete'
), typed AS (
  SELECT CAST(timezone('UTC', effective_at) AS DATE) AS order_date,
         CASE WHEN json_type(payload, '$.region') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.region') END AS region,
         CASE WHEN json_type(payload, '$.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 9)) END AS amount
  FROM live
), grouped AS (
  SELECT order_date, region, count(*) AS order_count, sum(amount) AS total, count(amount) AS measured
  FROM typed GROUP BY order_date, region
)
SELECT order_date, region, CAST(order_count AS BIGINT) AS order_count,
       CAST(total AS DECIMAL(38, 9)) AS total_amount,
       CASE WHEN measured > 0 THEN
         CAST(sign(total) * ((2 * abs(CAST(total * 1000000000 AS HUGEINT)) + measured) // (2 * measured)) AS DECIMAL(38, 0))
         * CAST(0.000000001 AS DECIMAL(38, 9))
       END AS avg_amount,
       TIMESTAMP '2026-04-01 00:00:00' AS gold_loaded_at
FROM grouped
