WITH alerts AS (
    SELECT client_id, check_date, CASE WHEN max(server_errors) > 0 THEN 'PROBLEM' ELSE 'OK' END AS status
    FROM dds_fact_site_health GROUP BY client_id, check_date
    QUALIFY status <> lag(status, 1, 'OK') OVER (PARTITION BY client_id ORDER BY check_date)
)
SELECT *, (check_date - lag(check_date) OVER (PARTITION BY client_id ORDER BY check_date))::INTEGER AS days_in_previous
FROM alerts
