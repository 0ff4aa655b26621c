WITH lines AS (
    SELECT 'stg_clients' AS table_name, line_id, id, reason AS fault FROM {judged_client_lines}
    WHERE file_date = (SELECT max(file_date) FROM stg_clients)
    UNION ALL
    SELECT 'stg_campaigns', line_id, id, reason FROM {judged_campaign_lines}
)
SELECT table_name, line_id, id, coalesce(fault, 'superseded') AS reason FROM lines
QUALIFY fault IS NOT NULL OR line_id < max(line_id) OVER (PARTITION BY table_name, id, fault)
