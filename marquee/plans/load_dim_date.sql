SELECT * REPLACE (FullDate::DATE AS FullDate) FROM dim_date
