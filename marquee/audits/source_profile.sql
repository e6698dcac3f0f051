SELECT table_name, column_name, len(cells) AS row_count,
       len(cells) - list_count(cells) AS null_count, len(list_distinct(cells)) AS distinct_count,
       CASE WHEN column_name IN ('seat', 'title', 'genre', 'name', 'city', 'channel', 'note') THEN
           list_max([length(regexp_replace(c, '[\x{10000}-\x{10FFFF}]', '..', 'g')) FOR c IN cells])
       END::INT AS max_length
FROM source_cells
