WITH run AS (SELECT DATE '2025-12-29' AS day)
SELECT * FROM {daily_run_marts}
