-- The advertising facts whose campaign is stored and has a client.
SELECT date_trunc('month', report_date)::DATE AS report_month, report_date, campaign_id, client_id, platform,
    impressions, clicks, cost, conversions
FROM dds_fact_advertising JOIN dds_campaigns AS c ON c.id = campaign_id
WHERE client_id IS NOT NULL
