WITH leads AS (
    SELECT cinema_id, channel,
           floor((epoch_us(start_time) - epoch_us(createdate)) / 6e7)::BIGINT AS lead
    FROM sold_tickets
    WHERE start_time IS NOT NULL
)
SELECT cinema_id, channel, count(*) AS ticket_count,
       count(*) FILTER (lead < 0) AS after_start_count,
       count(*) FILTER (lead >= 1440) AS advance_count,
       list_sort(list(lead))[(count(*) + 1) // 2] AS median_lead,
       list_sort(list(lead))[(count(*) * 9 + 9) // 10] AS p90_lead
FROM leads
GROUP BY cinema_id, channel
