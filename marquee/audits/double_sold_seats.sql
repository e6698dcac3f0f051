WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY showtime_id, seat ORDER BY id) AS place
    FROM ticket
    WHERE showtime_id IS NOT NULL AND seat IS NOT NULL AND invoice_id IS NOT NULL
)
SELECT showtime_id, seat, count(*) AS ticket_count, count(DISTINCT invoice_id) AS invoice_count,
       min(id) AS first_ticket_id, coalesce(sum(price) FILTER (place > 1), 0) AS surplus_value
FROM numbered
GROUP BY showtime_id, seat
HAVING count(*) > 1
