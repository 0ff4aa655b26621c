WITH candidates AS (
    SELECT id, name, website, industry, manager, file_date, line_id FROM {judged_client_lines} WHERE reason IS NULL
    UNION ALL
    SELECT id, name, website, industry, manager, NULL, NULL FROM dds_clients
), newest AS (
    SELECT id FROM stg_clients WHERE file_date = (SELECT max(file_date) FROM stg_clients) AND id IS NOT NULL
)
SELECT id, name, website, industry, manager, id IN (FROM newest) AS is_active, file_date AS source_date
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC NULLS LAST, line_id DESC) = 1
