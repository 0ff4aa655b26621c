WITH site_days AS (
    SELECT website, check_date, coalesce(sum(server_errors), 0) AS errors, max(load_time_ms) AS load_time
    FROM dds_fact_site_health JOIN dds_clients AS c ON c.id = client_id GROUP BY ALL
), problems AS (
    SELECT *, check_date - row_number() OVER (PARTITION BY website ORDER BY check_date)::INTEGER AS episode
    FROM site_days WHERE errors > 0
), episodes AS (
    SELECT website, min(check_date) AS start_date, max(check_date) AS end_date, count(*)::INTEGER AS days,
        sum(errors)::BIGINT AS total_errors, max(load_time) AS worst_load_time
    FROM problems GROUP BY website, episode
)
SELECT *, EXISTS (
    FROM site_days AS d WHERE d.website IS NOT DISTINCT FROM episodes.website AND check_date = end_date + 1
) AS recovered
FROM episodes
