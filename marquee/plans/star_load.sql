SELECT 'DimDate' AS table_name,
       count(*) AS row_count,
       count(DISTINCT DateSK) AS key_count,
       (SELECT count(*) FROM invoice WHERE createdate IS NULL) AS rejected_count,
       NULL::DECIMAL(38,2) AS gross
FROM load_dim_date
UNION ALL
SELECT 'DimMovie', count(*), count(DISTINCT MovieID_OLTP),
       (SELECT count(*) FROM dim_movie) - count(*), NULL
FROM load_dim_movie
UNION ALL
SELECT 'DimCinema', count(*), count(DISTINCT CinemaID_OLTP),
       (SELECT count(*) FROM dim_cinema) - count(*), NULL
FROM load_dim_cinema
UNION ALL
SELECT 'DimProduct', count(*), count(DISTINCT ProductID_OLTP),
       (SELECT count(*) FROM dim_product) - count(*), NULL
FROM load_dim_product
UNION ALL
SELECT 'FactSalesRevenue', count(*), count(DISTINCT ItemID_OLTP), 0, coalesce(sum(ItemPrice), 0)
FROM fact_sales_revenue
