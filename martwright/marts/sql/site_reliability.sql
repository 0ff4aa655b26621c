SELECT check_date AS report_date, website, round(avg(load_time_ms))::INTEGER AS avg_load_time,
    sum(server_errors)::BIGINT AS total_errors, CASE WHEN total_errors > 0 THEN 'PROBLEM' ELSE 'OK' END AS status
FROM dds_fact_site_health JOIN dds_clients AS c ON c.id = client_id
GROUP BY check_date, website
