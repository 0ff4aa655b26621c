-- All four marts in one shape, from the tables facts, checks, campaigns and clients.
WITH dds_fact_advertising AS (FROM facts), dds_fact_site_health AS (FROM checks),
    dds_campaigns AS (FROM campaigns), dds_clients AS (FROM clients)
SELECT mart, period, name, detail, columns('value_')::DECIMAL(18, 2)
FROM (
    SELECT 'platform_stats', report_date, platform, NULL, avg_ctr, avg_cpc, clicks FROM {platform_stats}
    UNION ALL
    SELECT 'site_reliability', report_date, website, status, avg_load_time, total_errors, NULL FROM {site_reliability}
    UNION ALL
    SELECT 'client_kpi', report_month, client_name, industry, total_spend, total_conversions, cpl FROM {client_kpi}
    UNION ALL
    SELECT 'agency_finance', report_month, manager, NULL, active_clients, turnover, commission FROM {agency_finance}
) AS marts (mart, period, name, detail, value_1, value_2, value_3)
