SELECT p.*, t.seat, s.start_time, i.createdate, i.totaldiscount, i.totalamount, i.customer_id,
       i.channel
FROM ticket_screenings p
JOIN ticket t ON t.id = p.ticket_id
JOIN showtime s ON s.id = p.showtime_id
JOIN invoice i ON i.id = p.invoice_id
WHERE i.createdate IS NOT NULL
