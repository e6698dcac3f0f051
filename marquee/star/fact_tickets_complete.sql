SELECT t.id AS ItemID_OLTP,
       coalesce(i.id, -1) AS InvoiceID_OLTP,
       coalesce(strftime(i.createdate, '%Y%m%d')::INT, -1) AS DateKey,
       coalesce(m.id, -1) AS MovieSK,
       coalesce(c.id, -1) AS CinemaSK,
       t.price AS ItemPrice,
       (SELECT count(*) FROM product_lines l WHERE l.invoice_id = i.id) AS product_rows
FROM ticket t
LEFT JOIN showtime s ON s.id = t.showtime_id
LEFT JOIN movie m ON m.id = s.movie_id
LEFT JOIN room r ON r.id = s.room_id
LEFT JOIN cinema c ON c.id = r.cinema_id
LEFT JOIN invoice i ON i.id = t.invoice_id
