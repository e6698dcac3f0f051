WITH measured AS (
    SELECT *,
           CASE WHEN column_name = if(table_name = 'productusage', 'invoice_id', 'id') THEN
               list_sum(cells::BIGINT[])
           END AS ids,
           CASE WHEN column_name IN ('seat', 'title', 'genre', 'name', 'city', 'channel', 'note')
               THEN list_sum([length(c) FOR c IN cells])
           END AS letters
    FROM source_cells
)
SELECT table_name, max(len(cells)) AS row_count, count(*)::INT AS column_count,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells,
       coalesce(sum(ids), 0)::DECIMAL(38,0) AS id_sum,
       coalesce(sum(letters), 0)::BIGINT AS text_length
FROM measured
GROUP BY table_name
