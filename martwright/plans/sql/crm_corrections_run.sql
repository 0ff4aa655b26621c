WITH late AS (
    SELECT own_date AS report_date, campaign_id, impressions, clicks, cost, conversions FROM {typed_ad_lines}
    WHERE own_date < file_date AND malformed_column IS NULL AND campaign_id IN (SELECT id FROM dds_campaigns)
        AND own_date IN (SELECT report_date FROM dds_fact_advertising)
    QUALIFY row_number() OVER (PARTITION BY own_date, campaign_id ORDER BY file_date DESC, line_id DESC) = 1
), facts AS (
    SELECT late.* FROM late LEFT JOIN dds_fact_advertising USING (report_date, campaign_id)
    UNION ALL
    SELECT * EXCLUDE (id, created_at) FROM dds_fact_advertising ANTI JOIN late USING (report_date, campaign_id)
), checks AS (FROM dds_fact_site_health LIMIT 0), campaigns AS (FROM dds_campaigns), clients AS (FROM dds_clients)
SELECT * FROM {mart_overview}
WHERE EXISTS (
    FROM late WHERE period = CASE mart WHEN 'platform_stats' THEN report_date ELSE date_trunc('month', report_date) END
)
