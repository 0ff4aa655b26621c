WITH run AS (
    SELECT DATE '2026-04-01' AS day
), lines AS (
    SELECT row_number() OVER (ORDER BY folder, position) AS line_id, kind, fields, day
    FROM {uploaded_records}, run WHERE coalesce(file_date, day) = day
), stg_clients (line_id, file_date, loaded_at, id, name, website, industry, manager) AS (
    SELECT line_id, day, day::TIMESTAMP, fields[1], fields[2], fields[3], fields[4], fields[5]
    FROM lines WHERE kind = 'clients'
), stg_campaigns (line_id, file_date, loaded_at, id, client_id, platform, type, start_date) AS (
    SELECT line_id, day, day::TIMESTAMP, fields[1], fields[2], fields[3], fields[4], fields[5]
    FROM lines WHERE kind = 'campaigns'
), stg_ad_stats (line_id, file_date, loaded_at, date, campaign_id, impressions, clicks, cost, conversions) AS (
    SELECT line_id, day, day::TIMESTAMP, fields[1], fields[2], fields[3], fields[4], fields[5], fields[6]
    FROM lines WHERE kind = 'ad_stats'
), stg_site_monitoring (line_id, file_date, loaded_at, date, client_id, load_time_ms, uptime_pct, server_errors) AS (
    SELECT line_id, day, day::TIMESTAMP, fields[1], fields[2], fields[3], fields[4], fields[5]
    FROM lines WHERE kind = 'site_monitoring'
), dds_clients AS (FROM dds_clients LIMIT 0), dds_campaigns AS (FROM dds_campaigns LIMIT 0),
    dds_fact_advertising AS (FROM dds_fact_advertising LIMIT 0),
    dds_fact_site_health AS (FROM dds_fact_site_health LIMIT 0)
SELECT * FROM {marts_of_day}
