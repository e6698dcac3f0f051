SELECT grouping(cinema_id, genre, weekday)::INT AS rolled_up, cinema_id, genre, weekday,
       count(*) AS ticket_count, count(DISTINCT invoice_id) AS invoice_count,
       coalesce(sum(price), 0) AS revenue
FROM (SELECT *, isodow(createdate)::INT AS weekday FROM sold_tickets JOIN movie ON id = movie_id)
GROUP BY CUBE (cinema_id, genre, weekday)
HAVING count(*) > 0
