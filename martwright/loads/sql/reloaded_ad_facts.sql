-- The advertising facts once the days listed in ad_days are replaced by their files.
SELECT report_date, campaign_id, impressions, clicks, cost, conversions
FROM dds_fact_advertising WHERE report_date NOT IN (FROM ad_days)
UNION ALL
SELECT file_date, campaign_id, impressions, clicks, cost, conversions
FROM {judged_ad_lines} WHERE reason IS NULL AND file_date IN (FROM ad_days)
