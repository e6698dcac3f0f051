WITH invoices AS (
    SELECT invoice_id, date_trunc('month', createdate)::DATE AS month_start,
           arg_min(cinema_id, ticket_id) AS cinema_id, count(*) AS tickets
    FROM sold_tickets
    GROUP BY 1, 2
), snacks AS (
    SELECT invoice_id, count(*) AS lines, sum(quantity * price::DECIMAL(38,2)) AS spend
    FROM product_lines
    GROUP BY 1
)
SELECT cinema_id, month_start, count(*) AS invoice_count, sum(tickets)::BIGINT AS ticket_count,
       count(lines) AS attached_count, count(lines) / count(*) AS attach_rate,
       coalesce(sum(spend), 0) AS product_revenue,
       product_revenue::DOUBLE / ticket_count AS spend_per_ticket
FROM invoices
LEFT JOIN snacks USING (invoice_id)
GROUP BY 1, 2
