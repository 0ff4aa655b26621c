-- Every campaign line once, with the faults that show without looking at the clients.
WITH dated AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS start_date
    )
    FROM stg_campaigns
)
SELECT *,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN length(id) > 50 OR length(platform) > 50 OR length(type) > 50 THEN 'too_long'
        WHEN start_date IS NULL THEN 'bad_date'
    END AS fault
FROM dated
