SELECT date_trunc('hour', createdate) AS hour_start, channel, count(*) AS invoice_count,
       coalesce(sum(totaldiscount), 0) AS discount, coalesce(sum(totalamount), 0) AS final_amount,
       count(*) FILTER (posted_at > createdate + INTERVAL 1 HOUR) AS late_count
FROM invoice
WHERE createdate IS NOT NULL
GROUP BY ALL
