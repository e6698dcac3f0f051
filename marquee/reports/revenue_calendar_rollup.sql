WITH dated AS (
    SELECT *, strftime(createdate, '%Y') AS y, y || '-Q' || quarter(createdate) AS q,
           strftime(createdate, '%Y-%m') AS m
    FROM invoice
    WHERE createdate IS NOT NULL
)
SELECT coalesce(m, q, y, 'all') AS period,
       CASE WHEN m IS NOT NULL THEN 'month' WHEN q IS NOT NULL THEN 'quarter'
            WHEN y IS NOT NULL THEN 'year' ELSE 'all' END AS grain,
       count(*) AS invoice_count, count(*) FILTER (totaldiscount > 0) AS discounted_count,
       coalesce(sum(totaldiscount), 0) AS discount, coalesce(sum(totalamount), 0) AS final_amount
FROM dated
GROUP BY ROLLUP (y, q, m)
