WITH needed AS (
    SELECT folder, file_date AS run_date,
        unnest(['clients', 'campaigns', 'ad_stats_' || file_date, 'site_monitoring_' || file_date]) || '.csv'
            AS file_name
    FROM (SELECT DISTINCT folder FROM inbox_files), (SELECT DISTINCT file_date FROM {parsed_uploads})
    WHERE file_date IS NOT NULL
)
SELECT * FROM needed ANTI JOIN inbox_files USING (folder, file_name)
