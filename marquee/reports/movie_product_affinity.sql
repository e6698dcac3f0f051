WITH sales AS (
    SELECT DISTINCT InvoiceID_OLTP AS id, MovieSK AS movie_id, ProductSK AS product_id
    FROM fact_sales_revenue
)
SELECT DISTINCT movie_id, product_id,
       count(*) OVER (PARTITION BY movie_id, product_id) AS pair_invoices,
       count(DISTINCT id) OVER (PARTITION BY movie_id) AS movie_invoices,
       count(DISTINCT id) OVER (PARTITION BY product_id) AS product_invoices,
       pair_invoices * (SELECT count(DISTINCT id) FROM sales) / (movie_invoices * product_invoices)
           AS lift
FROM sales
