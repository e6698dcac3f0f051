WITH lines AS (
    SELECT invoice_id, true AS is_ticket, price::DECIMAL(38,2) AS value FROM ticket
    UNION ALL
    SELECT u.invoice_id, false, u.quantity * p.price::DECIMAL(38,2)
    FROM productusage u
    LEFT JOIN product p ON p.id = u.product_id
), totals AS (
    SELECT i.id, count(is_ticket) AS line_count, count(value) AS valued,
           coalesce(sum(value) FILTER (is_ticket), 0) AS ticket_total,
           coalesce(sum(value) FILTER (NOT is_ticket), 0) AS product_total,
           i.totalamount + coalesce(i.totaldiscount, 0) - coalesce(sum(value), 0) AS difference
    FROM invoice i
    LEFT JOIN lines ON lines.invoice_id = i.id
    GROUP BY i.id, i.totalamount, i.totaldiscount
)
SELECT id AS invoice_id,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN difference IS NULL OR valued < line_count THEN 'incomplete'
            WHEN difference <> 0 THEN 'mismatch' END AS status,
       ticket_total, product_total, difference
FROM totals
WHERE status IS NOT NULL
