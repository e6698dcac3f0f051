WITH keyed AS (
    SELECT id, strftime(createdate, '%Y%m%d%H%M%S') AS DateSK,
           if(posted_at < '2024-07-01', 1, 2) AS load
    FROM invoice
    WHERE createdate IS NOT NULL
), numbered AS (
    SELECT DateSK, row_number() OVER (ORDER BY min(load), DateSK) AS date_id
    FROM keyed
    GROUP BY DateSK
)
SELECT id AS invoice_id, DateSK, date_id FROM keyed JOIN numbered USING (DateSK)
