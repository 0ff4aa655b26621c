WITH names AS (
    SELECT 'stg_clients' AS table_name, unnest(['id', 'name', 'website', 'industry', 'manager']) AS column_name
    UNION ALL
    SELECT 'stg_campaigns', unnest(['id', 'client_id', 'platform', 'type', 'start_date'])
    UNION ALL
    SELECT 'stg_ad_stats', unnest(['date', 'campaign_id', 'impressions', 'clicks', 'cost', 'conversions'])
    UNION ALL
    SELECT 'stg_site_monitoring', unnest(['date', 'client_id', 'load_time_ms', 'uptime_pct', 'server_errors'])
), lines AS (
    SELECT 'stg_clients' AS table_name, * FROM stg_clients
    UNION ALL BY NAME SELECT 'stg_campaigns' AS table_name, * FROM stg_campaigns
    UNION ALL BY NAME SELECT 'stg_ad_stats' AS table_name, * FROM stg_ad_stats
    UNION ALL BY NAME SELECT 'stg_site_monitoring' AS table_name, * FROM stg_site_monitoring
), cells AS (
    SELECT * FROM lines
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (columns(* EXCLUDE (table_name, line_id, file_date, loaded_at))))
)
SELECT table_name, column_name, count(line_id) AS row_count, count(line_id) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count, count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length
FROM names LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
