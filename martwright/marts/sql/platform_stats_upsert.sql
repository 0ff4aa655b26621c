WITH published AS {platform_stats}, facts AS {ad_facts_backfill}, campaigns AS {campaign_dim_merge}, recomputed AS (
    WITH dds_fact_advertising AS (FROM facts), dds_campaigns AS (FROM campaigns)
    SELECT * FROM {platform_stats} WHERE report_date IN (SELECT file_date FROM stg_ad_stats)
)
SELECT * REPLACE (CASE WHEN count(*) OVER rivals = 2 THEN 'updated' ELSE action END AS action)
FROM (SELECT *, 'inserted' AS action FROM recomputed UNION ALL SELECT *, 'kept' FROM published) AS offered
WINDOW rivals AS (PARTITION BY report_date, platform)
QUALIFY offered.action = 'inserted' OR count(*) OVER rivals = 1
