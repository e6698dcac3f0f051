WITH states AS (
    SELECT id, NULL::TIMESTAMP AS since, {'title': title, 'genre': genre} AS state FROM movie
    UNION
    SELECT movie_id, changed_at, if(op = 'D', NULL, {'title': title, 'genre': genre})
    FROM movie_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY movie_id, changed_at)
), turns AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY since NULLS FIRST)
), periods AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS until FROM turns
)
SELECT id AS MovieID_OLTP,
       (row_number() OVER (PARTITION BY id ORDER BY since NULLS FIRST))::INT AS version,
       state.title AS Title, state.genre AS Genre, since AS valid_from, until AS valid_to
FROM periods
WHERE state IS NOT NULL
