SELECT report_date, campaign_id,
    CASE WHEN a.campaign_id IS NULL THEN 'added' WHEN b.campaign_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    a.cost AS old_cost, b.cost AS new_cost, (coalesce(b.cost, 0) - coalesce(a.cost, 0))::DECIMAL(18, 2) AS cost_delta
FROM dds_fact_advertising AS a FULL JOIN {ad_facts_backfill} AS b USING (report_date, campaign_id)
WHERE report_date IN (SELECT file_date FROM stg_ad_stats INTERSECT SELECT report_date FROM dds_fact_advertising)
    AND (a.campaign_id, a.impressions, a.clicks, a.cost, a.conversions)
        IS DISTINCT FROM (b.campaign_id, b.impressions, b.clicks, b.cost, b.conversions)
