-- per UTC day and stock code: the version that was valid when the day ended
WITH changes AS (
  SELECT * FROM raw_events WHERE source_table = 'inventory'
), days AS (
  SELECT CAST(unnest(generate_series(min(timezone('UTC', event_timestamp))::DATE::TIMESTAMP,
                                     max(timezone('UTC', event_timestamp))::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS stock_date
  FROM changes
), ranked AS (
  SELECT stock_date, business_key, operation, event_timestamp, CASE WHEN json_valid(payload_json) THEN payload_json END AS payload,
         row_number() OVER (PARTITION BY stock_date, business_key ORDER BY event_timestamp DESC, event_id DESC) AS rn
  FROM days JOIN changes ON timezone('UTC', event_timestamp) < stock_date + INTERVAL 1 DAY
)
SELECT stock_date, business_key AS sku,
       CASE WHEN json_type(payload, '$.warehouse') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
            THEN json_extract_string(payload, '$.warehouse') END AS warehouse,
       CASE WHEN regexp_full_match(json_extract_string(payload, '$.on_hand'), '[+-]?[0-9]+([.]0+)?')
            THEN CAST(CAST(json_extract_string(payload, '$.on_hand') AS DECIMAL(38, 9)) AS BIGINT) END AS on_hand,
       CASE WHEN regexp_full_match(json_extract_string(payload, '$.reserved'), '[+-]?[0-9]+([.]0+)?')
            THEN CAST(CAST(json_extract_string(payload, '$.reserved') AS DECIMAL(38, 9)) AS BIGINT) END AS reserved,
       event_timestamp AS changed_at
FROM ranked WHERE rn = 1 AND operation <> 'delete'
