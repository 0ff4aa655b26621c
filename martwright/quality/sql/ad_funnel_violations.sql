SELECT * FROM (
    SELECT report_date, campaign_id, unnest([
        CASE WHEN impressions IS NULL OR clicks IS NULL OR cost IS NULL OR conversions IS NULL THEN 'null_measure' END,
        CASE WHEN least(impressions, clicks, cost, conversions) < 0 THEN 'negative_measure' END,
        CASE WHEN clicks > impressions THEN 'clicks_over_impressions' END,
        CASE WHEN conversions > clicks THEN 'conversions_over_clicks' END,
        CASE WHEN clicks = 0 AND cost > 0 THEN 'cost_without_clicks' END,
        CASE WHEN report_date < start_date THEN 'before_start' END
    ]) AS rule, cost
    FROM dds_fact_advertising LEFT JOIN dds_campaigns AS c ON c.id = campaign_id
) WHERE rule IS NOT NULL
