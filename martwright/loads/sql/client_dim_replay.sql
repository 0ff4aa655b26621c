WITH lines AS {judged_client_lines}, candidates AS (
    SELECT id, name, website, industry, manager, loaded_at AS updated_at, file_date, line_id, true AS is_active
    FROM lines WHERE reason IS NULL
    UNION ALL
    SELECT id, name, website, industry, manager, updated_at, DATE '-infinity', 0, is_active FROM dds_clients
), events AS (
    SELECT DISTINCT id, file_date, is_active FROM candidates
    UNION ALL
    SELECT id, e.file_date, false
    FROM (SELECT id, min(file_date) AS since FROM candidates GROUP BY id) AS known
    JOIN (SELECT DISTINCT file_date FROM lines) AS e ON e.file_date > since
    WHERE NOT EXISTS (FROM lines WHERE lines.id = known.id AND lines.file_date = e.file_date)
), outcomes AS (
    SELECT id, arg_max(is_active, file_date) AS is_active,
        count(*) FILTER (was_active AND NOT is_active) AS deactivations,
        count(*) FILTER (is_active AND NOT was_active) AS reactivations
    FROM (SELECT *, lag(is_active) OVER (PARTITION BY id ORDER BY file_date) AS was_active FROM events)
    GROUP BY id
)
SELECT id, name, website, industry, manager, outcomes.is_active, updated_at, deactivations, reactivations
FROM candidates JOIN outcomes USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_date DESC, line_id DESC) = 1
