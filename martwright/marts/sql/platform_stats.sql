-- DuckDB divides decimals as doubles, so the ratios are taken as integers with twenty places.
WITH ratios AS (
    SELECT report_date, platform, clicks,
        clicks::HUGEINT * 10_000_000_000_000_000_000_000 // nullif(impressions, 0) AS ctr,
        (cost::DECIMAL(30, 2) * 100)::HUGEINT * 1_000_000_000_000_000_000 // nullif(clicks, 0) AS cpc
    FROM dds_fact_advertising JOIN dds_campaigns AS c ON c.id = campaign_id
), means AS (
    SELECT report_date, platform, sum(clicks)::BIGINT AS clicks,
        sum(ctr) // nullif(count(ctr), 0) AS ctr, sum(cpc) // nullif(count(cpc), 0) AS cpc
    FROM ratios GROUP BY report_date, platform
)
SELECT report_date, platform,
    (sign(ctr) * ((abs(ctr) + 500_000_000_000_000_002) // 1_000_000_000_000_000_000) * 0.01)::DECIMAL(10, 2) AS avg_ctr,
    (sign(cpc) * ((abs(cpc) + 500_000_000_000_000_002) // 1_000_000_000_000_000_000) * 0.01)::DECIMAL(10, 2) AS avg_cpc,
    clicks
FROM means
