SELECT DateSK, * EXCLUDE (DateSK), count(*) AS timestamp_count
FROM load_dim_date
GROUP BY ALL
