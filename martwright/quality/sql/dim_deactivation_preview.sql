WITH dropped (dimension, id) AS (
    SELECT 'clients', id FROM dds_clients ANTI JOIN (
        SELECT id FROM stg_clients WHERE file_date = (SELECT max(file_date) FROM stg_clients)
    ) USING (id) WHERE is_active
    UNION ALL
    SELECT 'campaigns', id FROM dds_campaigns ANTI JOIN (
        SELECT id FROM stg_campaigns WHERE file_date = (SELECT max(file_date) FROM stg_campaigns)
    ) USING (id) WHERE is_active
), spend (dimension, id, cost, report_date) AS (
    SELECT 'clients', client_id, cost, report_date FROM {campaign_facts}
    UNION ALL
    SELECT 'campaigns', campaign_id, cost, report_date FROM dds_fact_advertising
)
SELECT dimension, id, coalesce(sum(cost), 0)::DECIMAL(18, 2) AS stored_cost, max(report_date) AS last_report_date
FROM dropped LEFT JOIN spend USING (dimension, id) GROUP BY ALL
