SELECT 'stg_ad_stats' AS table_name, line_id, file_date, campaign_id AS key_value, reason, malformed_column
FROM {judged_ad_lines}
UNION ALL
SELECT 'stg_site_monitoring', line_id, file_date, client_id, reason, malformed_column FROM {judged_site_lines}
