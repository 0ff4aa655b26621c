WITH totals AS (
    SELECT report_month, client_name, industry, sum(cost)::DECIMAL(18, 2) AS spend, sum(conversions)::BIGINT AS leads
    FROM {client_facts} GROUP BY ALL
)
SELECT report_month, client_name, industry, spend AS total_spend, leads AS total_conversions,
    {cost_per_lead}::DECIMAL(18, 2) AS cpl
FROM totals
