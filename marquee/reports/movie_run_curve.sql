WITH weeks AS (
    SELECT movie_id, (floor((start_time::DATE - release_date) / 7) + 1)::INT AS run_week,
           count(DISTINCT showtime_id) AS showtime_count, count(*) AS ticket_count,
           coalesce(sum(price), 0) AS revenue
    FROM sold_tickets
    JOIN movie m ON m.id = movie_id
    WHERE start_time IS NOT NULL AND release_date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       sum(w.revenue) OVER (PARTITION BY w.movie_id ORDER BY w.run_week) AS cumulative_revenue,
       w.revenue::DOUBLE / nullif(p.revenue, 0) AS hold
FROM weeks w
LEFT JOIN weeks p ON p.movie_id = w.movie_id AND p.run_week = w.run_week - 1
