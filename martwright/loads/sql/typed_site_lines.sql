-- Every monitoring line once, with null for each measure that is not well formed.
WITH typed AS (
    SELECT DISTINCT line_id, file_date, client_id,
        date IS DISTINCT FROM strftime(file_date, '%Y-%m-%d') AS is_off_date,
        try_cast(regexp_extract(load_time_ms, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS load_time_ms,
        try_cast(regexp_extract(uptime_pct, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(38, 2)) AS uptime_pct,
        try_cast(regexp_extract(server_errors, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS server_errors
    FROM stg_site_monitoring
)
SELECT * REPLACE (try_cast(uptime_pct AS DECIMAL(5, 2)) AS uptime_pct),
    CASE
        WHEN load_time_ms IS NULL THEN 'load_time_ms'
        WHEN try_cast(uptime_pct AS DECIMAL(5, 2)) IS NULL THEN 'uptime_pct'
        WHEN server_errors IS NULL THEN 'server_errors'
    END AS malformed_column
FROM typed
