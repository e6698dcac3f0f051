WITH marked AS (
    SELECT customer_id, createdate, totalamount,
           createdate > lag(createdate) OVER (PARTITION BY customer_id ORDER BY createdate)
               + INTERVAL 3 HOUR AS opens
    FROM invoice
    WHERE customer_id IS NOT NULL AND createdate IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY createdate) AS visit
    FROM marked
)
SELECT customer_id, min(createdate) AS visit_start, max(createdate) AS visit_end,
       count(*) AS invoice_count, coalesce(sum(totalamount), 0) AS spend
FROM numbered
GROUP BY customer_id, visit
