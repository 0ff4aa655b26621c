WITH present AS (
    SELECT client_id, report_month, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS amount,
        report_month = min(report_month) OVER (PARTITION BY client_id) AS is_first
    FROM {campaign_facts} GROUP BY client_id, report_month
), carried AS (
    SELECT client_id, (report_month + INTERVAL 1 MONTH)::DATE AS report_month, amount AS earlier FROM present
)
SELECT client_id, report_month, coalesce(amount, 0) AS spend, coalesce(earlier, 0) AS previous_spend,
    CASE
        WHEN amount IS NULL THEN 'lost'
        WHEN is_first THEN 'new'
        WHEN earlier IS NULL THEN 'returned'
        WHEN amount > earlier THEN 'up'
        WHEN amount < earlier THEN 'down'
        ELSE 'flat'
    END AS movement
FROM present FULL JOIN carried USING (client_id, report_month)
WHERE report_month <= (SELECT max(report_date) FROM dds_fact_advertising)
