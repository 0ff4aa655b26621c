WITH facts AS {ad_facts_day_replace}, campaigns AS {campaign_dim_merge}, clients AS {client_dim_merge}, recomputed AS (
    WITH dds_fact_advertising AS (FROM facts), dds_campaigns AS (FROM campaigns), dds_clients AS (FROM clients)
    SELECT * FROM {client_kpi}
)
SELECT * FROM recomputed WHERE report_month = DATE '2025-12-01'
UNION ALL
SELECT * FROM {client_kpi} WHERE report_month <> DATE '2025-12-01'
