SELECT date_trunc('month', i.createdate)::DATE AS month_start,
       if(line_type = 'ticket', 'movie', 'product') AS item_type,
       if(line_type = 'ticket', s.movie_id, l.item_id) AS item_id,
       count(DISTINCT i.id) AS invoice_count,
       sum(gross) AS gross, sum(discount) AS discount, sum(net) AS net
FROM discount_allocation l
JOIN invoice i ON i.id = l.invoice_id
LEFT JOIN ticket t ON t.id = if(line_type = 'ticket', l.item_id, NULL)
LEFT JOIN showtime s ON s.id = t.showtime_id
GROUP BY 1, 2, 3
