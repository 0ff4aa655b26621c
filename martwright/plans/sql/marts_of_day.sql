-- The marts after the day in the table run was loaded.
WITH ad_days AS (FROM run), site_days AS (FROM run), facts AS {reloaded_ad_facts}, checks AS {reloaded_site_facts},
    campaigns AS {campaign_dim_merge}, clients AS {client_dim_merge}
SELECT marts.* FROM {mart_overview} AS marts, run
WHERE period = CASE WHEN mart IN ('client_kpi', 'agency_finance') THEN date_trunc('month', day) ELSE day END
