WITH clients AS (
    SELECT report_month, manager, client_id, sum(cost) AS spend,
        spend::DOUBLE / sum(spend) OVER (PARTITION BY report_month, manager) AS share
    FROM {client_facts} GROUP BY report_month, manager, client_id HAVING spend > 0
)
SELECT report_month, manager, count(*) AS paying_clients, first(client_id ORDER BY spend DESC, client_id)
    AS top_client_id, max(share) AS top_client_share, 1 / sum(share * share) AS effective_clients
FROM clients GROUP BY report_month, manager
