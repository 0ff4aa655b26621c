WITH facts AS {ad_facts_backfill}, checks AS {site_facts_backfill},
    campaigns AS {campaign_dim_merge}, clients AS {client_dim_merge}
SELECT * FROM {mart_overview}
