WITH lines (table_name, file_date, key_value, line_id, fields) AS (
    SELECT 'stg_clients', file_date, id, line_id, [name, website, industry, manager] FROM stg_clients
    UNION
    SELECT 'stg_campaigns', file_date, id, line_id, [client_id, platform, type, start_date] FROM stg_campaigns
    UNION
    SELECT 'stg_ad_stats', file_date, campaign_id, line_id, [impressions, clicks, cost, conversions]
    FROM stg_ad_stats WHERE date = file_date::TEXT
    UNION
    SELECT 'stg_site_monitoring', file_date, client_id, line_id, [load_time_ms, uptime_pct, server_errors]
    FROM stg_site_monitoring WHERE date = file_date::TEXT
)
SELECT table_name, file_date, key_value, count(*) AS line_count, count(DISTINCT fields) AS version_count,
    max(line_id) AS last_line_id
FROM lines WHERE key_value IS NOT NULL
GROUP BY ALL HAVING line_count > 1
