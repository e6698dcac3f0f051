SELECT id AS ProductID_OLTP, name AS Name FROM product
UNION ALL
SELECT -1, 'Vé xem phim'
