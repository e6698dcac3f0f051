SELECT 'ticket' AS source_table, t.id AS ticket_id, t.invoice_id, NULL::BIGINT AS product_id,
       CASE WHEN s.id IS NULL THEN 'no_showtime'
            WHEN m.id IS NULL THEN 'no_movie'
            WHEN r.id IS NULL THEN 'no_room'
            WHEN c.id IS NULL THEN 'no_cinema'
            WHEN i.id IS NULL THEN 'no_invoice'
            WHEN i.createdate IS NULL THEN 'no_date'
            WHEN NOT EXISTS (FROM product_lines l WHERE l.invoice_id = i.id) THEN 'no_products'
       END AS reason
FROM ticket t
LEFT JOIN showtime s ON s.id = t.showtime_id
LEFT JOIN movie m ON m.id = s.movie_id
LEFT JOIN room r ON r.id = s.room_id
LEFT JOIN cinema c ON c.id = r.cinema_id
LEFT JOIN invoice i ON i.id = t.invoice_id
WHERE reason IS NOT NULL
UNION ALL
SELECT 'productusage', NULL, u.invoice_id, u.product_id,
       CASE WHEN i.id IS NULL THEN 'no_invoice'
            WHEN i.createdate IS NULL THEN 'no_date'
            WHEN p.id IS NULL THEN 'no_product'
            WHEN NOT EXISTS (FROM ticket_screenings t WHERE t.invoice_id = i.id) THEN 'no_tickets'
       END AS reason
FROM productusage u
LEFT JOIN invoice i ON i.id = u.invoice_id
LEFT JOIN product p ON p.id = u.product_id
WHERE reason IS NOT NULL
