WITH without_undated AS (
    SELECT table_name, row_count, if(table_name = 'DimDate', 0, rejected_count) AS bad_rows
    FROM star_load
), second_attempt AS (
    SELECT table_name,
           CASE WHEN bad_rows > 0 THEN 'failed'
                WHEN table_name = 'FactSalesRevenue' AND sum(bad_rows) OVER () > 0 THEN 'skipped'
                ELSE 'loaded' END AS status,
           bad_rows,
           if(status = 'loaded', row_count, 0) AS stored_rows
    FROM without_undated
), undated AS (
    SELECT id FROM invoice WHERE createdate IS NULL
)
SELECT 2 AS attempt, * FROM second_attempt
UNION ALL
SELECT 1, * FROM second_attempt WHERE NOT EXISTS (FROM undated)
UNION ALL
SELECT 1, table_name, if(table_name = 'DimDate', 'failed', 'skipped'),
       if(table_name = 'DimDate', rejected_count, 0), 0
FROM star_load
WHERE EXISTS (FROM undated)
