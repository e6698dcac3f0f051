WITH calendar AS (
    SELECT unnest(range(min(createdate)::DATE, max(createdate)::DATE + 1, INTERVAL 1 DAY)) AS d
    FROM invoice
)
SELECT strftime(d, '%Y%m%d')::INT AS DateKey,
       d::DATE AS FullDate,
       isodow(d)::INT AS DayNumberOfWeek,
       dayname(d) AS DayNameOfWeek,
       monthname(d) AS MonthName,
       month(d)::INT AS MonthNumberOfYear,
       quarter(d)::INT AS CalendarQuarter,
       year(d)::INT AS CalendarYear,
       count(i.id) AS invoice_count
FROM calendar
LEFT JOIN invoice i ON i.createdate::DATE = d::DATE
GROUP BY d
