WITH seen AS (
    SELECT movie_id, customer_id, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT movie_id, customer_id FROM sold_tickets WHERE customer_id IS NOT NULL)
), pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_customers,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM seen a
    JOIN seen b ON b.customer_id = a.customer_id AND b.movie_id <> a.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INT
           AS similarity_rank,
       other_movie_id, shared_customers, similarity
FROM pairs
QUALIFY similarity_rank <= 5
