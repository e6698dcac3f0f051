WITH counts AS (
    SELECT cinema_id, date_trunc('quarter', createdate)::DATE AS quarter_start, product_id,
           count(DISTINCT invoice_id) AS invoice_count
    FROM sold_tickets
    JOIN product_lines USING (invoice_id)
    GROUP BY ALL
)
SELECT cinema_id, quarter_start,
       (row_number() OVER (
           PARTITION BY cinema_id, quarter_start ORDER BY invoice_count DESC, product_id
       ))::INT AS product_rank,
       product_id, name AS product_name, invoice_count
FROM counts
JOIN product ON id = product_id
QUALIFY product_rank <= 5
