WITH entries AS (
    SELECT date_trunc('month', report_date)::DATE AS report_month, cost AS fact_cost,
        CASE WHEN d.id IS NULL THEN cost END AS unattributed_cost
    FROM dds_fact_advertising
    LEFT JOIN dds_campaigns AS c ON c.id = campaign_id
    LEFT JOIN dds_clients AS d ON d.id = client_id
    UNION ALL BY NAME
    SELECT report_month, total_spend AS kpi_spend FROM {client_kpi}
    UNION ALL BY NAME
    SELECT report_month, turnover AS finance_turnover, commission AS finance_commission FROM {agency_finance}
), totals AS (
    SELECT report_month, coalesce(sum(columns(* EXCLUDE report_month)), 0)::DECIMAL(18, 2)
    FROM entries GROUP BY report_month
)
SELECT *, (finance_commission - round(finance_turnover::DECIMAL(30, 2) * 0.10, 2))::DECIMAL(18, 2) AS commission_gap
FROM totals
