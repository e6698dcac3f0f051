WITH deciding AS (
    SELECT DISTINCT *
    FROM invoice_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY invoice_id)
)
SELECT c.invoice_id AS id, c.createdate, c.totaldiscount, c.totalamount, i.customer_id,
       c.change_id AS last_change_id
FROM deciding c
LEFT JOIN invoice i ON i.id = c.invoice_id
WHERE c.op <> 'D'
UNION ALL
SELECT id, createdate, totaldiscount, totalamount, customer_id, NULL
FROM invoice
WHERE id NOT IN (SELECT invoice_id FROM deciding)
