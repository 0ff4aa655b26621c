WITH totals AS (
    SELECT report_month, client_id, campaign_id, platform,
        coalesce(sum(cost), 0)::DECIMAL(18, 2) AS spend, coalesce(sum(conversions), 0)::BIGINT AS leads
    FROM {campaign_facts} GROUP BY ALL
)
SELECT report_month, client_id,
    row_number() OVER (PARTITION BY report_month, client_id ORDER BY spend DESC, campaign_id)::INTEGER AS position,
    campaign_id, platform, spend, leads AS conversions, {cost_per_lead}::DECIMAL(18, 2) AS cpl
FROM totals QUALIFY position <= 3
