SELECT ticket_id, showtime_id, movie_id, cinema_id, invoice_id, createdate, price, totaldiscount,
       totalamount
FROM sold_tickets
