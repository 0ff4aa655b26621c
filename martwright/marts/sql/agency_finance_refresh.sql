WITH facts AS {ad_facts_backfill}, campaigns AS {campaign_dim_merge}, clients AS {client_dim_merge}, recomputed AS (
    WITH dds_fact_advertising AS (FROM facts), dds_campaigns AS (FROM campaigns), dds_clients AS (FROM clients)
    SELECT * FROM {agency_finance}
), touched AS (
    SELECT DISTINCT date_trunc('month', file_date)::DATE FROM stg_ad_stats
)
SELECT *, true AS refreshed FROM recomputed WHERE report_month IN (FROM touched)
UNION ALL
SELECT *, false FROM {agency_finance} WHERE report_month NOT IN (FROM touched)
