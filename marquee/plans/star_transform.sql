SELECT table_name, column_name, len(cells) AS row_count,
       len(cells) - list_count(cells) AS null_count, len(list_distinct(cells)) AS distinct_count
FROM star_cells
