SELECT f.*,
       CASE WHEN i.posted_at < '2024-04-01' THEN 1
            WHEN i.posted_at < '2024-10-01' THEN 2
            ELSE 3 END AS load_run
FROM fact_sales_revenue f
JOIN invoice i ON i.id = f.InvoiceID_OLTP
