WITH RECURSIVE visitors AS (
    SELECT cinema_id, customer_id, count(*) OVER (PARTITION BY cinema_id) AS audience
    FROM (SELECT DISTINCT cinema_id, customer_id FROM sold_tickets WHERE seat IS NOT NULL)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.cinema_id AS one, b.cinema_id AS other
    FROM visitors a
    JOIN visitors b ON b.customer_id = a.customer_id AND b.cinema_id <> a.cinema_id
    GROUP BY 1, 2, a.audience, b.audience
    HAVING count(*) >= 3 AND count(*) * 4 >= least(a.audience, b.audience)
), reach(id, reached) AS (
    SELECT id, id FROM cinema
    UNION
    SELECT id, other FROM reach JOIN links ON one = reached
)
SELECT id AS cinema_id, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM visitors v WHERE v.cinema_id = id) AS audience_size,
       (SELECT count(*) FROM links WHERE one = id) AS link_count
FROM reach
GROUP BY id
