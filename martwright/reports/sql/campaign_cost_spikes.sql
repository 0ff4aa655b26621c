SELECT f.report_date, f.campaign_id, f.cost, median(h.cost::DECIMAL(19, 3)) AS median_cost,
    count(h.cost)::INTEGER AS history_days
FROM dds_fact_advertising AS f
JOIN dds_fact_advertising AS h ON h.campaign_id = f.campaign_id AND f.report_date - h.report_date BETWEEN 1 AND 14
GROUP BY f.id, f.report_date, f.campaign_id, f.cost
HAVING history_days >= 7 AND median_cost > 0 AND f.cost > 3 * median_cost
