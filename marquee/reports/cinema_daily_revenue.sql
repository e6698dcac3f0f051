WITH calendar AS (
    SELECT cinema_id,
           unnest(range(min(createdate)::DATE, max(createdate)::DATE + 1, INTERVAL 1 DAY))::DATE
               AS sale_date
    FROM sold_tickets
    GROUP BY cinema_id
), days AS (
    SELECT c.cinema_id, sale_date, count(ticket_id) AS ticket_count,
           coalesce(sum(price), 0) AS revenue
    FROM calendar c
    LEFT JOIN sold_tickets t ON t.cinema_id = c.cinema_id AND t.createdate::DATE = sale_date
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY cinema_id ORDER BY sale_date RANGE INTERVAL 6 DAY PRECEDING)
           AS revenue_7d,
       sum(revenue) OVER (PARTITION BY cinema_id, year(sale_date) ORDER BY sale_date) AS revenue_ytd
FROM days
