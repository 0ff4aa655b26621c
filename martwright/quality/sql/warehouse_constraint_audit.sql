WITH audits (table_name, findings) AS (
    SELECT 'stg_clients', [
        ('not_null', 'line_id', count(*) - count(line_id)), ('not_null', 'file_date', count(*) - count(file_date))
    ] FROM stg_clients
    UNION ALL
    SELECT 'stg_campaigns', [
        ('not_null', 'line_id', count(*) - count(line_id)), ('not_null', 'file_date', count(*) - count(file_date))
    ] FROM stg_campaigns
    UNION ALL
    SELECT 'stg_ad_stats', [
        ('not_null', 'line_id', count(*) - count(line_id)), ('not_null', 'file_date', count(*) - count(file_date))
    ] FROM stg_ad_stats
    UNION ALL
    SELECT 'stg_site_monitoring', [
        ('not_null', 'line_id', count(*) - count(line_id)), ('not_null', 'file_date', count(*) - count(file_date))
    ] FROM stg_site_monitoring
    UNION ALL
    SELECT 'dds_clients', [
        ('not_null', 'id', count(*) - count(id)),
        ('not_null', 'is_active', count(*) - count(is_active)),
        ('max_length', 'id', count(*) FILTER (length(id) > 50)),
        ('max_length', 'name', count(*) FILTER (length(name) > 255)),
        ('max_length', 'website', count(*) FILTER (length(website) > 255)),
        ('max_length', 'industry', count(*) FILTER (length(industry) > 100)),
        ('max_length', 'manager', count(*) FILTER (length(manager) > 100)),
        ('unique_key', 'id', count(*) FILTER (same_id > 1))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM dds_clients)
    UNION ALL
    SELECT 'dds_campaigns', [
        ('not_null', 'id', count(*) - count(id)),
        ('not_null', 'is_active', count(*) - count(is_active)),
        ('max_length', 'id', count(*) FILTER (length(id) > 50)),
        ('max_length', 'client_id', count(*) FILTER (length(client_id) > 50)),
        ('max_length', 'platform', count(*) FILTER (length(platform) > 50)),
        ('max_length', 'type', count(*) FILTER (length(type) > 50)),
        ('unique_key', 'id', count(*) FILTER (same_id > 1)),
        ('foreign_key', 'client_id', count(client_id) FILTER (client_id NOT IN (SELECT id FROM dds_clients)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM dds_campaigns)
    UNION ALL
    SELECT 'dds_fact_advertising', [
        ('not_null', 'id', count(*) - count(id)),
        ('not_null', 'report_date', count(*) - count(report_date)),
        ('not_null', 'campaign_id', count(*) - count(campaign_id)),
        ('max_length', 'campaign_id', count(*) FILTER (length(campaign_id) > 50)),
        ('unique_key', 'id', count(*) FILTER (same_id > 1)),
        ('unique_key', 'report_date, campaign_id', count(*) FILTER (same_key > 1)),
        ('foreign_key', 'campaign_id', count(*) FILTER (campaign_id NOT IN (SELECT id FROM dds_campaigns)))
    ] FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS same_id,
            count(*) OVER (PARTITION BY report_date, campaign_id) AS same_key
        FROM dds_fact_advertising
    )
    UNION ALL
    SELECT 'dds_fact_site_health', [
        ('not_null', 'id', count(*) - count(id)),
        ('not_null', 'check_date', count(*) - count(check_date)),
        ('not_null', 'client_id', count(*) - count(client_id)),
        ('max_length', 'client_id', count(*) FILTER (length(client_id) > 50)),
        ('unique_key', 'id', count(*) FILTER (same_id > 1)),
        ('unique_key', 'check_date, client_id', count(*) FILTER (same_key > 1)),
        ('foreign_key', 'client_id', count(*) FILTER (client_id NOT IN (SELECT id FROM dds_clients)))
    ] FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS same_id,
            count(*) OVER (PARTITION BY check_date, client_id) AS same_key
        FROM dds_fact_site_health
    )
    UNION ALL
    SELECT 'raw_clients', [
        ('not_null', 'id', count(*) - count(id)),
        ('max_length', 'name', count(*) FILTER (length(name) > 100)),
        ('unique_key', 'id', count(*) FILTER (same_id > 1))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM raw_clients)
    UNION ALL
    SELECT 'raw_orders', [
        ('not_null', 'id', count(*) - count(id)),
        ('unique_key', 'id', count(*) FILTER (same_id > 1)),
        ('foreign_key', 'client_id', count(client_id) FILTER (client_id NOT IN (SELECT id FROM raw_clients)))
    ] FROM (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM raw_orders)
)
SELECT table_name, finding[1] AS constraint_name, finding[2] AS "columns", finding[3] AS violations
FROM (SELECT table_name, unnest(findings) AS finding FROM audits)
