WITH paid AS (
    SELECT t.showtime_id, t.price, i.createdate
    FROM ticket t
    JOIN invoice i ON i.id = t.invoice_id
    WHERE i.createdate IS NOT NULL
)
SELECT s.id AS showtime_id, count(createdate) AS ticket_count, coalesce(sum(price), 0) AS revenue,
       seat_count,
       if(seat_count > 0, count(createdate) / seat_count, NULL) AS occupancy,
       if(seat_count > 0, list_sort(list(createdate))[seat_count], NULL) AS sold_out_at
FROM showtime s
LEFT JOIN room r ON r.id = s.room_id
LEFT JOIN paid ON paid.showtime_id = s.id
GROUP BY s.id, seat_count
