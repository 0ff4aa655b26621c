WITH newest AS {judged_campaign_lines}, winners AS (
    SELECT * FROM newest WHERE reason IS NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT id, client_id, platform, type, start_date, true AS is_active, loaded_at AS updated_at FROM winners
UNION ALL
SELECT id, client_id, platform, type, start_date, is_active AND EXISTS (FROM newest WHERE newest.id = d.id), updated_at
FROM dds_campaigns AS d ANTI JOIN winners USING (id)
