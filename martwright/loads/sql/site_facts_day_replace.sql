WITH site_days AS (SELECT DATE '2025-12-29')
SELECT * FROM {reloaded_site_facts}
