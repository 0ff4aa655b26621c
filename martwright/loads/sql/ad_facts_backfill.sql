WITH ad_days AS (SELECT DISTINCT file_date FROM stg_ad_stats)
SELECT * FROM {reloaded_ad_facts}
