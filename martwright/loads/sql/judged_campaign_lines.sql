-- The lines of the newest campaign extract, with the reason why they are invalid.
SELECT l.*, coalesce(fault, CASE WHEN l.client_id IS NOT NULL AND c.id IS NULL THEN 'unknown_client' END) AS reason
FROM {typed_campaign_lines} AS l
LEFT JOIN {client_dim_merge} AS c ON c.id = l.client_id
WHERE file_date = (SELECT max(file_date) FROM stg_campaigns)
