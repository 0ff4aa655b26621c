WITH known AS (
    SELECT id, false AS is_campaign FROM dds_clients UNION SELECT id, false FROM stg_clients
    UNION SELECT id, true FROM dds_campaigns UNION SELECT id, true FROM stg_campaigns
)
SELECT table_name, missing_id, line_count, first(id ORDER BY length(id), id) AS suggested_id
FROM {staged_orphan_references}
JOIN known ON is_campaign = (table_name = 'stg_ad_stats')
    AND lower(replace(id, ' ', '')) = lower(replace(missing_id, ' ', ''))
GROUP BY table_name, missing_id, line_count
