WITH staged (table_name, file_date, staged_rows) AS (
    SELECT 'stg_ad_stats', file_date, count(*) FROM stg_ad_stats GROUP BY file_date
    UNION ALL
    SELECT 'stg_site_monitoring', file_date, count(*) FROM stg_site_monitoring GROUP BY file_date
), held (table_name, file_date, held_rows) AS (
    SELECT 'stg_ad_stats', report_date, count(*) FROM dds_fact_advertising GROUP BY report_date
    UNION ALL
    SELECT 'stg_site_monitoring', check_date, count(*) FROM dds_fact_site_health GROUP BY check_date
)
SELECT table_name, file_date, staged_rows, staged_rows - count(*) AS copies,
    count(*) FILTER (reason = 'off_date') AS off_date,
    count(*) FILTER (reason = 'orphan') AS orphan,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'superseded') AS superseded,
    count(*) FILTER (reason IS NULL) AS loaded,
    coalesce(held_rows, 0) AS stored_rows,
    loaded = 0 AND stored_rows > 0 AS empties_day
FROM {judged_fact_lines} JOIN staged USING (table_name, file_date) LEFT JOIN held USING (table_name, file_date)
GROUP BY table_name, file_date, staged_rows, held_rows
