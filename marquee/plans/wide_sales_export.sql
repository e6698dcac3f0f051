SELECT f.InvoiceID_OLTP, f.ItemID_OLTP,
       i.createdate::DATE AS FullDate,
       dayname(i.createdate) AS DayNameOfWeek,
       month(i.createdate)::INT AS MonthNumberOfYear,
       year(i.createdate)::INT AS CalendarYear,
       m.title AS Title, m.genre AS Genre, c.name AS CinemaName, p.name AS ProductName, f.ItemPrice
FROM fact_sales_revenue f
JOIN invoice i ON i.id = f.InvoiceID_OLTP
JOIN movie m ON m.id = f.MovieSK
JOIN cinema c ON c.id = f.CinemaSK
JOIN product p ON p.id = f.ProductSK
