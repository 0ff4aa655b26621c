SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS line_count,
    count(*) FILTER (is_off_date) AS off_date_count, count(malformed_column) AS malformed_count,
    min(file_date) AS oldest_file_date
FROM {typed_ad_lines} GROUP BY hour_start
