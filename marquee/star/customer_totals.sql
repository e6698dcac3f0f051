SELECT customer_id,
       (max(max(createdate)::DATE) OVER () - max(createdate)::DATE)::INT AS recency_days,
       count(*) AS invoice_count, coalesce(sum(totalamount), 0) AS spend
FROM invoice
WHERE customer_id IS NOT NULL AND createdate IS NOT NULL
GROUP BY customer_id
