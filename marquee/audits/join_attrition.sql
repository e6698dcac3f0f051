WITH s1 AS (SELECT t.*, movie_id, room_id FROM ticket t JOIN showtime s ON s.id = showtime_id),
s2 AS (SELECT s1.* FROM s1 JOIN movie m ON m.id = movie_id),
s3 AS (SELECT s2.*, cinema_id FROM s2 JOIN room r ON r.id = room_id),
s4 AS (SELECT s3.* FROM s3 JOIN cinema c ON c.id = cinema_id),
s5 AS (SELECT s4.* FROM s4 JOIN invoice i ON i.id = invoice_id),
s6 AS (SELECT s5.*, product_id FROM s5 JOIN productusage USING (invoice_id)),
s7 AS (SELECT s6.* FROM s6 JOIN product p ON p.id = product_id),
survivors(stage, id, price) AS (
    SELECT 0, id, price FROM ticket
    UNION ALL SELECT 1, id, price FROM s1
    UNION ALL SELECT 2, id, price FROM s2
    UNION ALL SELECT 3, id, price FROM s3
    UNION ALL SELECT 4, id, price FROM s4
    UNION ALL SELECT 5, id, price FROM s5
    UNION ALL SELECT 6, id, price FROM s6
    UNION ALL SELECT 7, id, price FROM s7
), stages(stage, table_name) AS (
    VALUES (0, 'ticket'), (1, 'showtime'), (2, 'movie'), (3, 'room'), (4, 'cinema'),
           (5, 'invoice'), (6, 'productusage'), (7, 'product')
)
SELECT stage, table_name, count(id) AS row_count, count(DISTINCT id) AS ticket_count,
       coalesce(sum(price), 0) AS gross
FROM stages
LEFT JOIN survivors USING (stage)
GROUP BY ALL
