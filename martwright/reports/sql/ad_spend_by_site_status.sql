WITH statuses AS (
    SELECT client_id, check_date AS report_date, CASE WHEN max(server_errors) > 0 THEN 'PROBLEM' ELSE 'OK' END AS status
    FROM dds_fact_site_health GROUP BY client_id, check_date
), totals AS (
    SELECT client_id, report_month, coalesce(status, 'UNCHECKED') AS site_status, count(DISTINCT report_date) AS days,
        coalesce(sum(cost), 0)::DECIMAL(18, 2) AS spend, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(conversions), 0)::BIGINT AS leads
    FROM {campaign_facts} LEFT JOIN statuses USING (client_id, report_date) GROUP BY ALL
)
SELECT * EXCLUDE leads, leads AS conversions, {cost_per_lead}::DECIMAL(18, 2) AS cpl FROM totals
