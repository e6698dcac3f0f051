WITH gaps AS (
    SELECT id + 1 AS gap_start, lead(id) OVER (ORDER BY id) - 1 AS gap_end
    FROM invoice
    QUALIFY gap_end >= gap_start
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_count,
       count(t.id) AS ticket_count,
       (SELECT count(*) FROM productusage u WHERE u.invoice_id BETWEEN gap_start AND gap_end)
           AS usage_count,
       coalesce(sum(t.price), 0) AS ticket_value
FROM gaps
LEFT JOIN ticket t ON t.invoice_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
