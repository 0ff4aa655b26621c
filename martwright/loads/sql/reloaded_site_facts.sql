-- The site health facts once the days listed in site_days are replaced by their files.
SELECT check_date, client_id, load_time_ms, uptime_pct, server_errors
FROM dds_fact_site_health WHERE check_date NOT IN (FROM site_days)
UNION ALL
SELECT file_date, client_id, load_time_ms, uptime_pct, server_errors
FROM {judged_site_lines} WHERE reason IS NULL AND file_date IN (FROM site_days)
