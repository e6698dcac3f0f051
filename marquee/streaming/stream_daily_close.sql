WITH dated AS (
    SELECT createdate::DATE AS sale_date, totalamount,
           coalesce(posted_at::DATE IN (sale_date, sale_date + 1), false) AS on_time
    FROM invoice
    WHERE createdate IS NOT NULL
)
SELECT sale_date,
       count(*) FILTER (on_time) AS closed_count,
       coalesce(sum(totalamount) FILTER (on_time), 0) AS closed_amount,
       count(*) FILTER (NOT on_time) AS aside_count,
       coalesce(sum(totalamount) FILTER (NOT on_time), 0) AS aside_amount
FROM dated
GROUP BY sale_date
