WITH states AS (
    SELECT id, NULL AS change_id, NULL AS changed_at, 'I' AS op, createdate, totalamount
    FROM invoice
    UNION
    SELECT invoice_id, change_id, changed_at, op, createdate, totalamount FROM invoice_changes
), entries AS (
    SELECT change_id, changed_at, op, createdate, totalamount, 1 AS sign FROM states
    UNION ALL
    SELECT lead(change_id) OVER log, lead(changed_at) OVER log, op, createdate, totalamount, -1
    FROM states
    WINDOW log AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
SELECT date_trunc('month', createdate)::DATE AS sale_month,
       date_trunc('month', changed_at)::DATE AS changed_month,
       count(DISTINCT change_id) AS change_count, sum(sign)::BIGINT AS invoice_delta,
       coalesce(sum(sign * totalamount), 0) AS amount_delta
FROM entries
WHERE change_id IS NOT NULL AND op <> 'D'
GROUP BY ALL
