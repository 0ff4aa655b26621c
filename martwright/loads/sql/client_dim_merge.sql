WITH newest AS (
    SELECT * FROM {judged_client_lines} WHERE file_date = (SELECT max(file_date) FROM stg_clients)
), winners AS (
    SELECT * FROM newest WHERE reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT id, name, website, industry, manager, true AS is_active, loaded_at AS updated_at FROM winners
UNION ALL
SELECT id, name, website, industry, manager, is_active AND EXISTS (FROM newest WHERE newest.id = d.id), updated_at
FROM dds_clients AS d ANTI JOIN winners USING (id)
