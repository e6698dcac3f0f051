SELECT t.id AS ticket_id, t.showtime_id, s.movie_id, s.room_id, r.cinema_id, t.invoice_id, t.price
FROM ticket t
JOIN showtime s ON s.id = t.showtime_id
JOIN movie m ON m.id = s.movie_id
JOIN room r ON r.id = s.room_id
JOIN cinema c ON c.id = r.cinema_id
