SELECT report_month, client_name, count(DISTINCT [industry]) AS industry_count,
    count(DISTINCT client_id) AS client_count, min(client_id) AS first_client_id,
    sum(cost)::DECIMAL(18, 2) AS total_spend
FROM {client_facts} GROUP BY report_month, client_name
HAVING industry_count > 1
