WITH tickets AS (
    SELECT cinema_id, price,
           date_trunc('month', createdate)::DATE AS sold_in,
           if(start_time IS NULL, 'infinity'::DATE,
              date_trunc('month', greatest(createdate, start_time))::DATE) AS earned_in
    FROM sold_tickets
), months AS (
    SELECT unnest(generate_series(min(sold_in), max(sold_in), INTERVAL 1 MONTH))::DATE AS m
    FROM tickets
)
SELECT cinema_id, m AS month_start,
       coalesce(sum(price) FILTER (sold_in < m AND earned_in >= m), 0) AS opening_balance,
       coalesce(sum(price) FILTER (sold_in = m), 0) AS sold_amount,
       coalesce(sum(price) FILTER (earned_in = m), 0) AS earned_amount,
       coalesce(sum(price) FILTER (earned_in > m), 0) AS closing_balance,
       count(*) FILTER (earned_in > m) AS open_tickets
FROM tickets
JOIN months ON m >= sold_in
GROUP BY ALL
