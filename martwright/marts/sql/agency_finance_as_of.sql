WITH named AS (
    SELECT id, file_date, manager FROM stg_clients
    QUALIFY row_number() OVER (PARTITION BY id, file_date ORDER BY line_id DESC) = 1
)
SELECT date_trunc('month', report_date)::DATE AS report_month,
    CASE WHEN named.id IS NULL THEN d.manager ELSE named.manager END AS manager,
    count(DISTINCT client_id) AS active_clients, sum(cost)::DECIMAL(18, 2) AS turnover,
    round(sum(cost) * 0.10, 2)::DECIMAL(18, 2) AS commission
FROM {ad_facts_backfill} AS f
JOIN {campaign_dim_merge} AS c ON c.id = campaign_id
LEFT JOIN dds_clients AS d ON d.id = client_id
ASOF LEFT JOIN named ON named.id = client_id AND report_date >= named.file_date
WHERE client_id IS NOT NULL
GROUP BY 1, 2
