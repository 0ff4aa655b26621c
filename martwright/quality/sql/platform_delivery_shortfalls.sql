WITH facts AS (
    SELECT file_date, platform, line_id
    FROM {judged_ad_lines} JOIN {campaign_dim_merge} AS c ON c.id = campaign_id WHERE reason IS NULL
), counts AS (
    SELECT d.file_date, p.platform, count(line_id) AS fact_count
    FROM (SELECT DISTINCT file_date FROM stg_ad_stats) AS d
    CROSS JOIN (SELECT DISTINCT platform FROM facts) AS p
    LEFT JOIN facts AS f ON f.file_date = d.file_date AND f.platform IS NOT DISTINCT FROM p.platform
    GROUP BY d.file_date, p.platform
), compared AS (
    SELECT c.*, list_median(list(e.fact_count ORDER BY e.file_date DESC)[:7]) AS usual_count
    FROM counts AS c
    JOIN counts AS e ON e.platform IS NOT DISTINCT FROM c.platform AND e.file_date < c.file_date AND e.fact_count > 0
    GROUP BY ALL
)
SELECT *, usual_count - fact_count >= 2 * sqrt(usual_count) AS is_significant
FROM compared WHERE fact_count < usual_count / 2
