-- business keys used by two or more source tables
SELECT business_key, list_sort(list(DISTINCT source_table)) AS tables, CAST(count(*) AS BIGINT) AS rows
FROM raw_events GROUP BY business_key HAVING count(DISTINCT source_table) >= 2
