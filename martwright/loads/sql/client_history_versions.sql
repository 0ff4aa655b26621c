WITH extracts AS (
    SELECT file_date, row_number() OVER by_date AS number, lead(file_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT file_date FROM stg_clients)
    WINDOW by_date AS (ORDER BY file_date)
), last_lines AS (
    SELECT * FROM stg_clients WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_date, id ORDER BY line_id DESC) = 1
), runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY id, name, website, industry, manager ORDER BY number) AS run
    FROM last_lines JOIN extracts USING (file_date)
)
SELECT id, min(file_date) AS valid_from, last(next_date ORDER BY number) AS valid_to, name, website, industry, manager
FROM runs
GROUP BY id, name, website, industry, manager, run
