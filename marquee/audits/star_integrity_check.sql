WITH members(table_name, key, copies) AS (
    SELECT 'DimDate', DateSK::BIGINT, count(*) FROM load_dim_date GROUP BY 2
    UNION ALL SELECT 'DimMovie', MovieID_OLTP, count(*) FROM load_dim_movie GROUP BY 2
    UNION ALL SELECT 'DimCinema', CinemaID_OLTP, count(*) FROM load_dim_cinema GROUP BY 2
    UNION ALL SELECT 'DimProduct', ProductID_OLTP, count(*) FROM load_dim_product GROUP BY 2
), used(table_name, key, facts) AS (
    SELECT 'DimDate', InvoiceDateSK::BIGINT, count(*) FROM fact_sales_revenue GROUP BY 2
    UNION ALL SELECT 'DimMovie', MovieSK, count(*) FROM fact_sales_revenue GROUP BY 2
    UNION ALL SELECT 'DimCinema', CinemaSK, count(*) FROM fact_sales_revenue GROUP BY 2
    UNION ALL SELECT 'DimProduct', ProductSK, count(*) FROM fact_sales_revenue GROUP BY 2
)
SELECT table_name,
       coalesce(sum(facts) FILTER (copies IS NULL), 0)::BIGINT AS unmatched_facts,
       coalesce(sum(facts) FILTER (copies > 1), 0)::BIGINT AS ambiguous_facts,
       coalesce(sum(facts * copies), 0)::BIGINT AS joined_rows,
       coalesce(sum(copies) FILTER (facts IS NULL), 0)::BIGINT AS unused_members
FROM (VALUES ('DimDate'), ('DimMovie'), ('DimCinema'), ('DimProduct')) dimensions(table_name)
LEFT JOIN (SELECT * FROM members FULL JOIN used USING (table_name, key)) USING (table_name)
GROUP BY table_name
