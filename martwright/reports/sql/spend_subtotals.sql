SELECT report_month, level,
    CASE WHEN level LIKE 'platform%' THEN platform END AS platform,
    CASE WHEN level LIKE '%industry' THEN industry END AS industry,
    sum(cost)::DECIMAL(18, 2) AS spend, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(conversions)::BIGINT AS conversions, count(DISTINCT client_id) AS client_count,
    100 * sum(clicks) / nullif(sum(impressions), 0) AS ctr, sum(cost)::DOUBLE / nullif(sum(clicks), 0) AS cpc
FROM {client_facts}, (SELECT unnest(['platform_industry', 'platform', 'industry', 'total']) AS level)
GROUP BY 1, 2, 3, 4
