WITH ids AS (
    SELECT id FROM invoice
    UNION SELECT invoice_id FROM ticket
    UNION SELECT invoice_id FROM productusage
)
SELECT ids.id AS invoice_id, i.createdate, i.totalamount, i.note,
       (SELECT count(*) FROM ticket t WHERE t.invoice_id IS NOT DISTINCT FROM ids.id)
           AS ticket_count,
       (SELECT count(*) FROM productusage u WHERE u.invoice_id IS NOT DISTINCT FROM ids.id)
           AS usage_count
FROM ids
LEFT JOIN invoice i ON i.id = ids.id
