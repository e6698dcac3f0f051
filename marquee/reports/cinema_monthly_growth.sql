WITH months AS (
    SELECT cinema_id, date_trunc('month', createdate)::DATE AS month_start,
           coalesce(sum(price), 0) AS revenue
    FROM sold_tickets
    GROUP BY ALL
)
SELECT c.*,
       (rank() OVER (PARTITION BY c.month_start ORDER BY c.revenue DESC))::INT AS month_rank,
       c.revenue::DOUBLE / nullif(sum(c.revenue) OVER (PARTITION BY c.month_start), 0)
           AS chain_share,
       c.revenue::DOUBLE / nullif(m.revenue, 0) - 1 AS month_growth,
       c.revenue::DOUBLE / nullif(y.revenue, 0) - 1 AS year_growth
FROM months c
LEFT JOIN months m ON m.cinema_id = c.cinema_id AND m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.cinema_id = c.cinema_id AND y.month_start = c.month_start - INTERVAL 1 YEAR
