-- Both dimensions are spelled out for every run date, under ids made of that date and their own.
WITH runs AS (
    SELECT day,
        (SELECT max(file_date) FROM stg_clients WHERE file_date <= day) AS client_extract,
        (SELECT max(file_date) FROM stg_campaigns WHERE file_date <= day) AS campaign_extract
    FROM (SELECT file_date AS day FROM stg_ad_stats INTERSECT SELECT file_date FROM stg_site_monitoring)
    WHERE day >= (SELECT min(file_date) FROM stg_clients) AND day >= (SELECT min(file_date) FROM stg_campaigns)
), client_writes AS (
    SELECT day AS written_on, id, name, website, industry, manager
    FROM runs JOIN {judged_client_lines} ON file_date = client_extract WHERE reason IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY day, id)
    UNION ALL
    SELECT DATE '0001-01-01' - 1, id, name, website, industry, manager FROM dds_clients
), clients AS (
    SELECT day || '/' || w.id AS id, name, website, industry, manager
    FROM (SELECT DISTINCT id FROM client_writes) AS ids CROSS JOIN runs
    ASOF JOIN client_writes AS w ON w.id = ids.id AND day >= written_on
), campaign_writes AS (
    SELECT day AS written_on, id, client_id, platform
    FROM runs JOIN {typed_campaign_lines} ON file_date = campaign_extract
    WHERE fault IS NULL AND (client_id IS NULL OR day || '/' || client_id IN (SELECT id FROM clients))
    QUALIFY line_id = max(line_id) OVER (PARTITION BY day, id)
    UNION ALL
    SELECT DATE '0001-01-01' - 1, id, client_id, platform FROM dds_campaigns
), campaigns AS (
    SELECT day || '/' || w.id AS id, day || '/' || client_id AS client_id, platform
    FROM (SELECT DISTINCT id FROM campaign_writes) AS ids CROSS JOIN runs
    ASOF JOIN campaign_writes AS w ON w.id = ids.id AND day >= written_on
), loaded AS (
    SELECT file_date AS report_date, campaign_id, impressions, clicks, cost, conversions FROM {typed_ad_lines}
    WHERE NOT is_off_date AND malformed_column IS NULL AND file_date || '/' || campaign_id IN (SELECT id FROM campaigns)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY file_date, campaign_id)
), checks AS (
    SELECT file_date AS check_date, c.id AS client_id, load_time_ms, server_errors
    FROM {typed_site_lines} AS l JOIN clients AS c ON c.id = file_date || '/' || l.client_id
    WHERE NOT is_off_date AND malformed_column IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY c.id)
), final_facts AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT * EXCLUDE (id, created_at) FROM dds_fact_advertising WHERE report_date NOT IN (SELECT day FROM runs)
), daily AS (
    WITH facts AS (SELECT * REPLACE (report_date || '/' || campaign_id AS campaign_id) FROM loaded)
    SELECT * FROM {mart_overview} WHERE mart IN ('platform_stats', 'site_reliability')
), monthly AS (
    WITH facts AS (
        SELECT * REPLACE (last_run || '/' || campaign_id AS campaign_id)
        FROM final_facts JOIN (SELECT max(day) AS last_run FROM runs GROUP BY date_trunc('month', day))
            ON date_trunc('month', last_run) = date_trunc('month', report_date)
    )
    SELECT * FROM {mart_overview} WHERE mart IN ('client_kpi', 'agency_finance')
)
SELECT * FROM daily UNION ALL SELECT * FROM monthly
