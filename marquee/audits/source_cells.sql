-- Every column of the eight tables, with the list of its values as text.
SELECT 'ticket' AS table_name, * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM ticket
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'showtime', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM showtime
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'movie', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM movie
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'room', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM room
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'cinema', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM cinema
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'invoice', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM invoice
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'product', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM product
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'productusage', * FROM (
    SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM productusage
) UNPIVOT (cells FOR column_name IN (COLUMNS(*)))
