SELECT c.id AS campaign_id, is_active, count(report_date) AS reported_days,
    min(report_date) AS first_date, max(report_date) AS last_date,
    sum(cost)::DECIMAL(18, 2) AS spend, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS conversions,
    first(report_date ORDER BY cost DESC, report_date) FILTER (cost IS NOT NULL) AS peak_date,
    (first_date - start_date)::INTEGER AS launch_delay
FROM dds_campaigns AS c LEFT JOIN dds_fact_advertising AS f ON f.campaign_id = c.id
GROUP BY c.id, is_active, start_date
