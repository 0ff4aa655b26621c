WITH ad_days AS (SELECT DATE '2025-12-29')
SELECT * FROM {reloaded_ad_facts}
