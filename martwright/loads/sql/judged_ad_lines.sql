-- Every advertising line once, with the reason why it is not loaded.
WITH checked AS (
    SELECT l.*,
        CASE
            WHEN is_off_date THEN 'off_date'
            WHEN c.id IS NULL THEN 'orphan'
            WHEN malformed_column IS NOT NULL THEN 'malformed'
        END AS fault
    FROM {typed_ad_lines} AS l LEFT JOIN {campaign_dim_merge} AS c ON c.id = l.campaign_id
)
SELECT *, coalesce(fault, CASE WHEN line_id < max(line_id) OVER rivals THEN 'superseded' END) AS reason
FROM checked
WINDOW rivals AS (PARTITION BY file_date, campaign_id, fault)
