SELECT p.invoice_id, p.createdate, ticket_count,
       (SELECT coalesce(sum(price), 0) FROM ticket t WHERE t.invoice_id = p.invoice_id)
           AS ticket_total,
       usage_count,
       CASE WHEN p.invoice_id NOT IN (SELECT id FROM invoice) THEN 'no_header'
            WHEN ticket_count + usage_count = 0 THEN 'no_lines'
            WHEN usage_count = 0 THEN 'tickets_only'
            WHEN ticket_count = 0 THEN 'products_only'
            ELSE 'both' END AS status
FROM extract_purchases p
WHERE p.invoice_id IS NOT NULL
