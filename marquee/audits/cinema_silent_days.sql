WITH days AS (
    SELECT cinema_id, createdate::DATE AS d, count(*) AS tickets FROM sold_tickets GROUP BY ALL
), runs AS (
    SELECT cinema_id, d + 1 AS first_day,
           lead(d) OVER (PARTITION BY cinema_id ORDER BY d) - 1 AS last_day
    FROM days
    QUALIFY last_day > first_day
)
SELECT *, (last_day - first_day + 1)::INT AS day_count,
       (SELECT coalesce(sum(tickets), 0)::BIGINT FROM days WHERE d BETWEEN first_day AND last_day)
           AS chain_tickets
FROM runs
