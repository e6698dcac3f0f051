WITH tickets AS (
    SELECT date_trunc('month', i.createdate)::DATE AS month_start, t.price,
           t.id IN (SELECT ticket_id FROM ticket_screenings) AS placed,
           (SELECT count(*) FROM product_lines l WHERE l.invoice_id = i.id) AS u
    FROM ticket t
    JOIN invoice i ON i.id = t.invoice_id
    WHERE i.createdate IS NOT NULL
)
SELECT month_start,
       coalesce(sum(price), 0) AS ticket_revenue,
       coalesce(sum(price) FILTER (NOT placed), 0) AS lost_unplaced,
       coalesce(sum(price) FILTER (placed AND u = 0), 0) AS lost_no_products,
       coalesce(sum(price * (u - 1)) FILTER (placed AND u > 0), 0) AS added_by_repeats,
       coalesce(sum(price * u) FILTER (placed), 0) AS fact_gross
FROM tickets
GROUP BY month_start
