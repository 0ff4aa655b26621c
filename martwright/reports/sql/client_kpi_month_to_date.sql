WITH running AS (
    SELECT client_id, report_date, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS day_spend,
        coalesce(sum(sum(cost)) OVER so_far, 0)::DECIMAL(18, 2) AS spend,
        coalesce(sum(sum(conversions)) OVER so_far, 0)::BIGINT AS leads
    FROM {campaign_facts} GROUP BY client_id, report_month, report_date
    WINDOW so_far AS (PARTITION BY client_id, report_month ORDER BY report_date)
)
SELECT client_id, report_date, day_spend, spend AS mtd_spend, leads AS mtd_conversions,
    {cost_per_lead}::DECIMAL(18, 2) AS mtd_cpl
FROM running
