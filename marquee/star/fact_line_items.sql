SELECT invoice_id AS InvoiceID_OLTP,
       ticket_id AS ItemID_OLTP,
       strftime(createdate, '%Y%m%d%H%M%S') AS InvoiceDateSK,
       movie_id AS MovieSK,
       cinema_id AS CinemaSK,
       -1 AS ProductSK,
       1 AS QuantitySold,
       price AS ItemPrice,
       price::DECIMAL(38,2) AS LineRevenue_Gross
FROM sold_tickets
UNION ALL
SELECT i.id, NULL, strftime(i.createdate, '%Y%m%d%H%M%S'), NULL, NULL, l.product_id, l.quantity,
       l.price, l.quantity * l.price::DECIMAL(38,2)
FROM product_lines l
JOIN invoice i ON i.id = l.invoice_id
WHERE i.createdate IS NOT NULL
