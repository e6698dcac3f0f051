WITH weeks AS (
    SELECT date_trunc('week', createdate)::DATE AS week_start, movie_id, count(*) AS ticket_count,
           coalesce(sum(price), 0) AS revenue
    FROM sold_tickets
    GROUP BY ALL
), chart AS (
    SELECT *,
           (row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, movie_id))::INT
               AS chart_rank,
           revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY week_start), 0) AS share
    FROM weeks
)
SELECT c.week_start, c.chart_rank, c.movie_id, m.title, c.ticket_count, c.revenue, c.share,
       p.chart_rank AS previous_rank
FROM chart c
JOIN movie m ON m.id = c.movie_id
LEFT JOIN chart p ON p.movie_id = c.movie_id AND p.week_start = c.week_start - 7
WHERE c.chart_rank <= 10
