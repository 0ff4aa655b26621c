SELECT 'dds_clients' AS table_name, count(*) AS row_count FROM dds_clients
UNION ALL SELECT 'dds_campaigns', count(*) FROM dds_campaigns
UNION ALL SELECT 'dds_fact_advertising', count(*) FROM dds_fact_advertising
UNION ALL SELECT 'dds_fact_site_health', count(*) FROM dds_fact_site_health
UNION ALL SELECT 'raw_clients', count(*) FROM raw_clients
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT unnest([
    'stg_clients', 'stg_campaigns', 'stg_ad_stats', 'stg_site_monitoring', 'dm_platform_stats', 'dm_site_reliability',
    'dm_client_kpi', 'dm_agency_finance', 'mart_client_spend_report'
]), 0
