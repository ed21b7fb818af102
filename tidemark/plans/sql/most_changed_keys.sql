-- the ten most-changed business keys of each source table, with their share of its changes
WITH per_key AS (
  SELECT source_table, business_key, count(*) AS changes FROM raw_events GROUP BY 1, 2
), ranked AS (
  SELECT source_table, business_key, CAST(changes AS BIGINT) AS changes,
         changes / sum(changes) OVER (PARTITION BY source_table) AS share,
         row_number() OVER (PARTITION BY source_table ORDER BY changes DESC, business_key ASC) AS rank
  FROM per_key
)
SELECT source_table, business_key, changes, CAST(share AS DOUBLE) AS share, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
