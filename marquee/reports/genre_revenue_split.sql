WITH pieces AS (
    SELECT DISTINCT id, nfc_normalize(lower(trim(unnest(string_split(genre, ',')), ' '))) AS piece
    FROM movie
), genres AS (
    SELECT m.id, coalesce(piece, 'unknown') AS genre, count(*) OVER (PARTITION BY m.id) AS shares
    FROM movie m
    LEFT JOIN pieces p ON p.id = m.id AND piece <> ''
)
SELECT date_trunc('quarter', createdate)::DATE AS quarter_start, genre,
       count(DISTINCT movie_id) AS movie_count, count(*) AS ticket_count,
       coalesce(sum(price::DOUBLE / shares), 0) AS revenue
FROM sold_tickets
JOIN genres ON genres.id = movie_id
GROUP BY ALL
