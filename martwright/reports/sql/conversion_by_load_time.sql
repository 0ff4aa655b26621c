WITH speeds AS (
    SELECT client_id, check_date AS report_date, max(start) AS load_time_from
    FROM dds_fact_site_health JOIN (SELECT unnest([0, 500, 1000, 2000, 5000]) AS start) ON load_time_ms >= start
    GROUP BY client_id, check_date
), totals AS (
    SELECT industry, load_time_from, count(DISTINCT (client_id, report_date)) AS client_days,
        sum(cost)::DECIMAL(18, 2) AS spend, sum(clicks)::BIGINT AS clicks, sum(conversions)::BIGINT AS leads
    FROM {client_facts} JOIN speeds USING (client_id, report_date)
    WHERE clicks > 0 AND conversions >= 0 GROUP BY industry, load_time_from
)
SELECT * EXCLUDE leads, leads AS conversions, 100 * leads / clicks AS conversion_rate,
    {cost_per_lead}::DECIMAL(18, 2) AS cpl
FROM totals
