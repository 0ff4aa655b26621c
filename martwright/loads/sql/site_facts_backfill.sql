WITH site_days AS (SELECT DISTINCT file_date FROM stg_site_monitoring)
SELECT * FROM {reloaded_site_facts}
