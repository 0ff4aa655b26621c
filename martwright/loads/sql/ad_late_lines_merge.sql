WITH winners AS (
    SELECT own_date AS report_date, campaign_id, impressions, clicks, cost, conversions,
        (file_date - own_date)::INTEGER AS days_late
    FROM {typed_ad_lines}
    WHERE own_date <= file_date AND malformed_column IS NULL AND campaign_id IN (SELECT id FROM {campaign_dim_merge})
    QUALIFY row_number() OVER (PARTITION BY own_date, campaign_id ORDER BY file_date DESC, line_id DESC) = 1
)
SELECT winners.* FROM winners LEFT JOIN dds_fact_advertising USING (report_date, campaign_id)
UNION ALL
SELECT report_date, campaign_id, impressions, clicks, cost, conversions, NULL
FROM dds_fact_advertising ANTI JOIN winners USING (report_date, campaign_id)
