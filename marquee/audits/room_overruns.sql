WITH ending AS (
    SELECT s.*, start_time + to_minutes(runtime_minutes) AS ends
    FROM showtime s
    JOIN movie_runtime USING (movie_id)
    WHERE runtime_minutes BETWEEN 1 AND 900
)
SELECT s.id AS showtime_id, s.room_id, s.start_time, e.id AS blocked_by, e.ends AS blocked_until,
       (SELECT count(invoice_id) FROM ticket t WHERE t.showtime_id = s.id) AS ticket_count
FROM showtime s
JOIN ending e ON e.room_id = s.room_id AND e.ends > s.start_time
             AND (e.start_time < s.start_time OR e.start_time = s.start_time AND e.id < s.id)
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY e.ends DESC, e.id DESC) = 1
