WITH medians AS (
    SELECT showtime_id, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM ticket
    WHERE price > 0
    GROUP BY showtime_id
)
SELECT id AS ticket_id, showtime_id, price, median_price,
       if(price < 0, 'negative', 'high') AS reason
FROM ticket
LEFT JOIN medians USING (showtime_id)
WHERE showtime_id IS NOT NULL AND (price < 0 OR price > 3 * median_price)
