WITH purchases AS (
    SELECT customer_id, totalamount, date_trunc('month', createdate)::DATE AS bought_in,
           min(bought_in) OVER (PARTITION BY customer_id) AS cohort_month
    FROM invoice
    WHERE customer_id IS NOT NULL AND createdate IS NOT NULL
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(bought_in) FROM purchases))
           ))::INT AS month_offset
    FROM purchases
    GROUP BY cohort_month
)
SELECT g.cohort_month, month_offset, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(totalamount), 0) AS spend
FROM grid g
LEFT JOIN purchases p
       ON p.cohort_month = g.cohort_month
      AND date_diff('month', p.cohort_month, p.bought_in) = month_offset
GROUP BY 1, 2, 3
