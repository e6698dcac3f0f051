SELECT id AS showtime_id, room_id, start_time, lag(id) OVER schedule AS previous_id,
       (epoch_us(start_time) - epoch_us(lag(start_time) OVER schedule)) // 60000000
           AS minutes_apart,
       (SELECT count(invoice_id) FROM ticket t WHERE t.showtime_id = s.id) AS ticket_count
FROM showtime s
WHERE room_id IS NOT NULL AND start_time IS NOT NULL
WINDOW schedule AS (PARTITION BY room_id ORDER BY start_time, id)
QUALIFY minutes_apart < 90
