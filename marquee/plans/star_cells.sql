-- Every column of the five star tables, with the list of its values as text.
SELECT 'DimDate' AS table_name, * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_date
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'DimMovie', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_movie
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'DimCinema', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_cinema
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'DimProduct', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_product
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'FactSalesRevenue', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM fact_sales_revenue
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
