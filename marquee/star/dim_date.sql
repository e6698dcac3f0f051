SELECT DISTINCT
       createdate AS FullDate,
       strftime(createdate, '%Y%m%d%H%M%S') AS DateSK,
       isodow(createdate)::INT AS DayNumberOfWeek,
       dayname(createdate) AS DayNameOfWeek,
       monthname(createdate) AS MonthName,
       month(createdate)::INT AS MonthNumberOfYear,
       quarter(createdate)::INT AS CalendarQuarter,
       year(createdate)::INT AS CalendarYear
FROM invoice
WHERE createdate IS NOT NULL
