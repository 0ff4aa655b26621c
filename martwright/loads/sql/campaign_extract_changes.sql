WITH extracts AS (
    SELECT file_date, lead(file_date) OVER (ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT file_date FROM stg_campaigns)
), last_lines AS (
    SELECT * FROM stg_campaigns JOIN extracts USING (file_date) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, id ORDER BY line_id DESC) = 1
), compared AS (
    SELECT coalesce(b.file_date, a.next_date) AS file_date, coalesce(b.id, a.id) AS id,
        CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        CASE WHEN a.id = b.id THEN concat_ws(',',
            CASE WHEN a.client_id IS DISTINCT FROM b.client_id THEN 'client_id' END,
            CASE WHEN a.platform IS DISTINCT FROM b.platform THEN 'platform' END,
            CASE WHEN a.type IS DISTINCT FROM b.type THEN 'type' END,
            CASE WHEN a.start_date IS DISTINCT FROM b.start_date THEN 'start_date' END
        ) END AS changed_columns
    FROM last_lines AS a FULL JOIN last_lines AS b ON a.id = b.id AND a.next_date = b.file_date
)
SELECT * FROM compared
WHERE file_date > (SELECT min(file_date) FROM extracts) AND changed_columns IS DISTINCT FROM ''
