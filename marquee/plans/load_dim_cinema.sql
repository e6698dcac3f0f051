SELECT *
FROM dim_cinema
WHERE length(regexp_replace(coalesce(Name, ''), '[\x{10000}-\x{10FFFF}]', '..', 'g')) <= 100
