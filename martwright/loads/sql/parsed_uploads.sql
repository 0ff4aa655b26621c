-- Every upload with what its name says, its records as lists of fields, and its status.
WITH dated AS (
    SELECT *, try_cast(regexp_extract(file_name, '^(?:ad_stats|site_monitoring)_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)
        AS named_date
    FROM inbox_files
), parsed AS (
    SELECT folder, file_name,
        CASE WHEN named_date >= DATE '0001-01-01' THEN named_date END AS file_date,
        CASE
            WHEN file_name IN ('clients.csv', 'campaigns.csv') THEN left(file_name, -4)
            WHEN file_date IS NOT NULL THEN left(file_name, -15)
        END AS kind,
        CASE kind
            WHEN 'clients' THEN ['id', 'name', 'website', 'industry', 'manager']
            WHEN 'campaigns' THEN ['id', 'client_id', 'platform', 'type', 'start_date']
            WHEN 'ad_stats' THEN ['date', 'campaign_id', 'impressions', 'clicks', 'cost', 'conversions']
            ELSE ['date', 'client_id', 'load_time_ms', 'uptime_pct', 'server_errors']
        END AS wanted,
        [
            [
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR record IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
        ] AS records
    FROM dated
)
SELECT *,
    CASE
        WHEN kind IS NULL THEN 'ignored'
        WHEN len(records) = 0 THEN 'no_header'
        WHEN NOT list_has_all(wanted, records[1]) OR list_unique(records[1]) < len(records[1]) THEN 'bad_header'
        WHEN list_max([len(record) FOR record IN records]) > len(records[1]) THEN 'long_record'
        ELSE 'staged'
    END AS status
FROM parsed
