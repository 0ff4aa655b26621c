WITH facts AS {stream_ad_facts_upsert}, campaigns AS {campaign_dim_merge}
SELECT * FROM (
    WITH dds_fact_advertising AS (FROM facts), dds_campaigns AS (FROM campaigns) SELECT * FROM {platform_stats}
)
