SELECT showtime_id, seat_count, count(*) AS ticket_count, count(DISTINCT seat) AS seats_taken,
       CASE WHEN count(*) > seat_count THEN 'oversold' WHEN count(*) = seat_count THEN 'sold_out'
            ELSE 'nearly_full' END AS status
FROM ticket t
JOIN showtime s ON s.id = t.showtime_id
JOIN room r ON r.id = s.room_id
WHERE invoice_id IS NOT NULL AND seat_count > 0
GROUP BY showtime_id, seat_count
HAVING count(*) >= 0.8 * seat_count
