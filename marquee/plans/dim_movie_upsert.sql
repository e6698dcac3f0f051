WITH texts AS (
    SELECT id, title, genre, NULL AS change_id FROM movie
    UNION ALL
    SELECT movie_id, title, genre, change_id FROM movie_changes WHERE op <> 'D'
)
SELECT id AS MovieID_OLTP, title AS Title, genre AS Genre,
       id IN (
           SELECT movie_id FROM movie_changes c GROUP BY 1 HAVING arg_max(op, c.change_id) = 'D'
       ) AS is_deleted
FROM texts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
