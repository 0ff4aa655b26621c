-- Every advertising line once, with null for each measure that is not well formed.
WITH typed AS (
    SELECT DISTINCT line_id, file_date, loaded_at, campaign_id,
        date IS DISTINCT FROM strftime(file_date, '%Y-%m-%d') AS is_off_date,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN try_cast(date AS DATE) END AS own_date,
        try_cast(regexp_extract(impressions, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS impressions,
        try_cast(regexp_extract(clicks, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS clicks,
        try_cast(regexp_extract(cost, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DECIMAL(38, 2)) AS cost,
        try_cast(regexp_extract(conversions, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS conversions
    FROM stg_ad_stats
)
SELECT * REPLACE (try_cast(cost AS DECIMAL(18, 2)) AS cost),
    CASE
        WHEN impressions IS NULL THEN 'impressions'
        WHEN clicks IS NULL THEN 'clicks'
        WHEN try_cast(cost AS DECIMAL(18, 2)) IS NULL THEN 'cost'
        WHEN conversions IS NULL THEN 'conversions'
    END AS malformed_column
FROM typed
