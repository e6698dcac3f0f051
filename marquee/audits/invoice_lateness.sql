WITH delays AS (
    SELECT createdate::DATE AS sale_date, posted_at::DATE > createdate::DATE AS late, totalamount,
           floor((epoch_us(posted_at) - epoch_us(createdate)) / 1e6)::BIGINT AS delay
    FROM invoice
    WHERE createdate IS NOT NULL AND posted_at IS NOT NULL
)
SELECT sale_date, count(*) AS invoice_count, count(*) FILTER (late) AS late_count,
       coalesce(sum(totalamount) FILTER (late), 0) AS late_amount,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay
FROM delays
GROUP BY sale_date
