SELECT days_late, count(*) AS line_count, count(DISTINCT campaign_id) AS campaign_count,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT campaign_id, (file_date - own_date)::INTEGER AS days_late FROM {typed_ad_lines})
WHERE days_late IS NOT NULL GROUP BY days_late
