WITH published AS {site_reliability}, checks AS {site_facts_backfill}, clients AS {client_dim_merge}, recomputed AS (
    WITH dds_fact_site_health AS (FROM checks), dds_clients AS (FROM clients)
    SELECT * FROM {site_reliability} WHERE report_date IN (SELECT file_date FROM stg_site_monitoring)
)
SELECT * REPLACE (CASE WHEN count(*) OVER rivals = 2 THEN 'updated' ELSE action END AS action)
FROM (SELECT *, 'inserted' AS action FROM recomputed UNION ALL SELECT *, 'kept' FROM published) AS offered
WINDOW rivals AS (PARTITION BY report_date, website)
QUALIFY offered.action = 'inserted' OR count(*) OVER rivals = 1
