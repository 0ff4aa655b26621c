SELECT folder, kind, file_date, count(*) AS staged_rows,
    count(*) FILTER (field_1 IS DISTINCT FROM file_date::TEXT) AS off_date_rows
FROM {stage_daily_csv} GROUP BY ALL
