WITH site_days AS (
    SELECT file_date FROM stg_site_monitoring
    EXCEPT
    SELECT file_date FROM {judged_site_lines} WHERE reason IN ('malformed', 'superseded')
)
SELECT * FROM {reloaded_site_facts}
