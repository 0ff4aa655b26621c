WITH owners AS (
    SELECT c.id AS campaign_id, manager AS to_manager
    FROM {campaign_dim_merge} AS c JOIN {client_dim_merge} AS d ON d.id = client_id
)
SELECT report_month, manager AS from_manager, to_manager, count(DISTINCT campaign_id) AS campaign_count,
    sum(cost)::DECIMAL(18, 2) AS turnover, round(sum(cost) * 0.10, 2)::DECIMAL(18, 2) AS commission
FROM {client_facts} JOIN owners USING (campaign_id)
WHERE manager IS DISTINCT FROM to_manager
GROUP BY report_month, manager, to_manager
