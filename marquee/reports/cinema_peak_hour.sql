SELECT cinema_id, date_trunc('month', createdate)::DATE AS month_start, createdate AS window_start,
       ticket_count, revenue
FROM (
    SELECT cinema_id, createdate, count(*) OVER next_hour AS ticket_count,
           coalesce(sum(price) OVER next_hour, 0) AS revenue
    FROM sold_tickets
    WINDOW next_hour AS (
        PARTITION BY cinema_id ORDER BY epoch_us(createdate)
        RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    )
)
QUALIFY row_number() OVER (
    PARTITION BY cinema_id, month_start ORDER BY ticket_count DESC, createdate
) = 1
