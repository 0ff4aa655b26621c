SELECT report_date::TEXT AS date, nullif(campaign_id, '') AS campaign_id, impressions::TEXT AS impressions,
    clicks::TEXT AS clicks, cost::TEXT AS cost, conversions::TEXT AS conversions
FROM dds_fact_advertising
