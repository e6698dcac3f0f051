WITH tickets AS (
    SELECT t.createdate, t.price, if(c.change_id IS NULL, m.genre, c.genre) AS genre
    FROM sold_tickets t
    JOIN movie m ON m.id = t.movie_id
    LEFT JOIN movie_changes c
           ON c.movie_id = t.movie_id AND c.op <> 'D' AND c.changed_at <= t.createdate
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT date_trunc('month', createdate)::DATE AS month_start, genre, count(*) AS ticket_count,
       coalesce(sum(price), 0) AS revenue
FROM tickets
GROUP BY ALL
