WITH invoices AS (
    SELECT channel, totalamount AS paid, coalesce(totaldiscount, 0) AS off,
           (SELECT count(*) FROM ticket t WHERE t.invoice_id = i.id) AS tickets
    FROM invoice i
)
SELECT channel,
       CASE WHEN paid IS NULL OR paid < 0 OR off < 0 OR paid + off = 0 THEN 'invalid'
            WHEN off = 0 THEN 'none'
            WHEN off <= 0.10 * (paid + off) THEN 'up_to_10'
            WHEN off <= 0.25 * (paid + off) THEN 'up_to_25'
            WHEN paid > 0 THEN 'over_25'
            ELSE 'free' END AS band,
       count(*) AS invoice_count, sum(tickets)::BIGINT AS ticket_count, sum(off) AS discount,
       coalesce(sum(paid), 0) AS final_amount
FROM invoices
GROUP BY ALL
