WITH spans AS (
    SELECT client_id, min(check_date) AS first_check, max(check_date) AS last_check,
        CASE WHEN is_active THEN (SELECT max(check_date) FROM dds_fact_site_health) ELSE last_check END AS watched_until
    FROM dds_fact_site_health LEFT JOIN dds_clients AS c ON c.id = client_id
    GROUP BY client_id, is_active
), due AS (
    SELECT client_id, last_check, first_check + unnest(range(watched_until - first_check + 1))::INTEGER AS check_date
    FROM spans
), missed AS (
    SELECT *, check_date - row_number() OVER (PARTITION BY client_id ORDER BY check_date)::INTEGER AS gap
    FROM due ANTI JOIN dds_fact_site_health USING (client_id, check_date)
)
SELECT client_id, min(check_date) AS gap_start, max(check_date) AS gap_end, count(*)::INTEGER AS missing_days,
    gap_start > last_check AS is_open
FROM missed GROUP BY client_id, last_check, gap
