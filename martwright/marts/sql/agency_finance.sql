SELECT report_month, manager, count(DISTINCT client_id) AS active_clients, sum(cost)::DECIMAL(18, 2) AS turnover,
    round(sum(cost) * 0.10, 2)::DECIMAL(18, 2) AS commission
FROM {client_facts} GROUP BY report_month, manager
