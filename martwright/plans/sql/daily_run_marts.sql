-- What a run from staged lines publishes: nothing, unless each of its four inputs has a line.
SELECT marts.* FROM {marts_of_day} AS marts, run
WHERE EXISTS (FROM stg_clients) AND day IN (SELECT file_date FROM stg_ad_stats)
    AND EXISTS (FROM stg_campaigns) AND day IN (SELECT file_date FROM stg_site_monitoring)
