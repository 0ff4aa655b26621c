WITH files AS (
    SELECT table_name, file_date, min(loaded_at) AS first_line_at, max(loaded_at) AS last_line_at
    FROM (
        SELECT 'stg_clients' AS table_name, file_date, loaded_at FROM stg_clients
        UNION ALL SELECT 'stg_campaigns', file_date, loaded_at FROM stg_campaigns
        UNION ALL SELECT 'stg_ad_stats', file_date, loaded_at FROM stg_ad_stats
        UNION ALL SELECT 'stg_site_monitoring', file_date, loaded_at FROM stg_site_monitoring
    )
    GROUP BY table_name, file_date
)
SELECT *, greatest(last_line_at::DATE - file_date - 1, 0)::INTEGER AS days_overdue, EXISTS (
    FROM files AS later
    WHERE later.table_name = f.table_name AND later.file_date > f.file_date AND later.first_line_at < f.last_line_at
) AS was_overtaken
FROM files AS f
