SELECT client_id, date_trunc('month', check_date)::DATE AS report_month, count(*) AS checks,
    count(*) FILTER (server_errors > 0) AS problem_days,
    (round(avg((uptime_pct * 100)::INTEGER))::INTEGER * 0.01)::DECIMAL(5, 2) AS avg_uptime,
    min(uptime_pct) AS min_uptime,
    list(load_time_ms ORDER BY load_time_ms NULLS LAST)[ceil(0.95 * count(load_time_ms))::BIGINT] AS p95_load_time
FROM dds_fact_site_health GROUP BY 1, 2
