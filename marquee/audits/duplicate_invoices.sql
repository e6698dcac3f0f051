SELECT id AS invoice_id, lag(id) OVER purchases AS previous_id, customer_id, totalamount,
       epoch_us(createdate) - epoch_us(lag(createdate) OVER purchases) AS gap_micros,
       EXISTS (FROM ticket t WHERE t.invoice_id = i.id)
           OR EXISTS (FROM productusage u WHERE u.invoice_id = i.id) AS has_lines
FROM invoice i
WHERE customer_id IS NOT NULL AND totalamount IS NOT NULL AND createdate IS NOT NULL
WINDOW purchases AS (PARTITION BY customer_id, totalamount ORDER BY createdate, id)
QUALIFY gap_micros <= 60000000
