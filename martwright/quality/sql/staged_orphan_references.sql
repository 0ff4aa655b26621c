WITH clients (client_id) AS (
    SELECT id FROM dds_clients UNION SELECT id FROM stg_clients
), campaigns (campaign_id) AS (
    SELECT id FROM dds_campaigns UNION SELECT id FROM stg_campaigns
), orphans (table_name, missing_id, file_date, line_id) AS (
    SELECT 'stg_campaigns', client_id, file_date, line_id FROM stg_campaigns ANTI JOIN clients USING (client_id)
    UNION
    SELECT 'stg_ad_stats', campaign_id, file_date, line_id FROM stg_ad_stats ANTI JOIN campaigns USING (campaign_id)
    UNION
    SELECT 'stg_site_monitoring', client_id, file_date, line_id
    FROM stg_site_monitoring ANTI JOIN clients USING (client_id)
)
SELECT table_name, missing_id, count(*) AS line_count,
    min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
