SELECT DateSK::BIGINT AS DateSK,
       (sum(d.timestamp_count) OVER ())::BIGINT AS timestamp_count,
       count(*) OVER () AS key_count,
       count(*) FILTER (d.timestamp_count > 1) OVER () AS shared_key_count,
       (SELECT count(*) FROM invoice WHERE createdate IS NULL) AS undated_count
FROM dim_date_by_second d
ORDER BY 1
LIMIT 5
