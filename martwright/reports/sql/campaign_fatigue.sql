WITH aged AS (
    SELECT campaign_id, platform, ((report_date - start_date) // 7)::INTEGER AS week, impressions, clicks
    FROM dds_fact_advertising JOIN dds_campaigns AS c ON c.id = campaign_id
    WHERE impressions > 0 AND clicks >= 0 AND report_date >= start_date
), openings AS (
    SELECT campaign_id, sum(clicks) / sum(impressions) AS first_rate FROM aged WHERE week = 0 GROUP BY campaign_id
)
SELECT platform, week, count(DISTINCT campaign_id) AS campaign_count, sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks, sum(clicks) / sum(impressions * first_rate) AS relative_ctr
FROM aged JOIN openings USING (campaign_id) WHERE first_rate > 0 GROUP BY platform, week
