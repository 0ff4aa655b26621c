-- Every client line of every extract once, with the reason why it is invalid.
SELECT DISTINCT *,
    CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN length(id) > 50 OR length(name) > 255 OR length(website) > 255
            OR length(industry) > 100 OR length(manager) > 100 THEN 'too_long'
    END AS reason
FROM stg_clients
