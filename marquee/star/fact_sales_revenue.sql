SELECT t.invoice_id AS InvoiceID_OLTP,
       t.ticket_id AS ItemID_OLTP,
       strftime(t.createdate, '%Y%m%d%H%M%S') AS InvoiceDateSK,
       t.movie_id AS MovieSK,
       t.cinema_id AS CinemaSK,
       l.product_id AS ProductSK,
       1 AS QuantitySold,
       t.price AS ItemPrice,
       t.price AS LineRevenue_Gross,
       t.totaldiscount AS InvoiceTotalDiscount_OLTP,
       t.totalamount AS InvoiceFinalAmount_OLTP
FROM sold_tickets t
JOIN product_lines l USING (invoice_id)
