SELECT file_date AS report_date, campaign_id, impressions, clicks, cost, conversions, line_id
FROM {judged_ad_lines} WHERE reason IS NULL
