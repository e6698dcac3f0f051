WITH links(link, parent) AS (
    VALUES ('ticket.showtime_id', 'showtime'), ('ticket.invoice_id', 'invoice'),
           ('showtime.movie_id', 'movie'), ('showtime.room_id', 'room'),
           ('room.cinema_id', 'cinema'), ('productusage.invoice_id', 'invoice'),
           ('productusage.product_id', 'product')
), ids(parent, id) AS (
    SELECT 'showtime', id FROM showtime
    UNION ALL SELECT 'invoice', id FROM invoice
    UNION ALL SELECT 'movie', id FROM movie
    UNION ALL SELECT 'room', id FROM room
    UNION ALL SELECT 'cinema', id FROM cinema
    UNION ALL SELECT 'product', id FROM product
), children(link, key, n) AS (
    SELECT 'ticket.showtime_id', showtime_id, count(*) FROM ticket GROUP BY 2
    UNION ALL SELECT 'ticket.invoice_id', invoice_id, count(*) FROM ticket GROUP BY 2
    UNION ALL SELECT 'showtime.movie_id', movie_id, count(*) FROM showtime GROUP BY 2
    UNION ALL SELECT 'showtime.room_id', room_id, count(*) FROM showtime GROUP BY 2
    UNION ALL SELECT 'room.cinema_id', cinema_id, count(*) FROM room GROUP BY 2
    UNION ALL SELECT 'productusage.invoice_id', invoice_id, count(*) FROM productusage GROUP BY 2
    UNION ALL SELECT 'productusage.product_id', product_id, count(*) FROM productusage GROUP BY 2
), matched AS (
    SELECT coalesce(p.link, c.link) AS link, p.id, c.key, c.n
    FROM (SELECT link, id FROM links JOIN ids USING (parent)) p
    FULL JOIN children c ON c.link = p.link AND c.key = p.id
)
SELECT link,
       coalesce(sum(n), 0)::BIGINT AS child_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (key IS NOT NULL AND id IS NULL), 0)::BIGINT AS dangling_rows,
       count(key) FILTER (id IS NULL) AS dangling_keys,
       count(id) FILTER (n IS NULL) AS childless_parents,
       coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_children
FROM links
LEFT JOIN matched USING (link)
GROUP BY link
