-- per region: row counts and MD5 checksums (id|amount|status) of source orders and of current orders
WITH ranked AS (
  SELECT business_key, operation,
         CASE WHEN json_valid(payload_json) THEN payload_json END AS payload,
         row_number() OVER (PARTITION BY business_key ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM raw_events WHERE source_table = 'orders'
), target AS (
  SELECT CASE WHEN json_type(payload, '$.region') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.region') END AS region,
         business_key AS id,
         CAST(CAST(round(CASE WHEN json_type(payload, '$.amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
                              THEN TRY_CAST(json_extract_string(payload, '$.amount') AS DECIMAL(38, 9)) END, 2)
                   AS DECIMAL(18, 2)) AS VARCHAR) AS amount,
         CASE WHEN json_type(payload, '$.status') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(payload, '$.status') END AS status
  FROM ranked WHERE rn = 1 AND operation <> 'delete'
), source AS (
  SELECT region, CAST(order_id AS VARCHAR) AS id, CAST(CAST(amount AS DECIMAL(18, 2)) AS VARCHAR) AS amount, status
  FROM source_orders
), hashed AS (
  SELECT region, true AS src, CAST('0x' || substr(md5(coalesce(id, '') || '|' || coalesce(amount, '') || '|' || coalesce(status, '')), 1, 15) AS BIGINT) AS h FROM source
  UNION ALL
  SELECT region, false, CAST('0x' || substr(md5(coalesce(id, '') || '|' || coalesce(amount, '') || '|' || coalesce(status, '')), 1, 15) AS BIGINT) FROM target
)
SELECT region,
       CAST(count(*) FILTER (WHERE src) AS BIGINT) AS source_rows,
       CAST(count(*) FILTER (WHERE NOT src) AS BIGINT) AS target_rows,
       CAST(coalesce(sum(CAST(h AS HUGEINT)) FILTER (WHERE src), 0) AS DECIMAL(38, 0)) AS source_checksum,
       CAST(coalesce(sum(CAST(h AS HUGEINT)) FILTER (WHERE NOT src), 0) AS DECIMAL(38, 0)) AS target_checksum,
       count(*) FILTER (WHERE src) = count(*) FILTER (WHERE NOT src) AS rows_match,
       coalesce(sum(CAST(h AS HUGEINT)) FILTER (WHERE src), 0) = coalesce(sum(CAST(h AS HUGEINT)) FILTER (WHERE NOT src), 0) AS checksum_match
FROM hashed GROUP BY region
