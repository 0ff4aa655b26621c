WITH cells AS (
    SELECT 'dds_clients' AS table_name, column_name, value
    FROM dds_clients UNPIVOT (value FOR column_name IN (name, website, industry, manager))
    UNION ALL
    SELECT 'dds_campaigns', column_name, value FROM dds_campaigns UNPIVOT (value FOR column_name IN (platform, type))
)
SELECT table_name, column_name, value, count(*) AS row_count, first_value(value) OVER (
    PARTITION BY table_name, column_name, lower(replace(value, ' ', '')) ORDER BY count(*) DESC, value
) AS usual_value
FROM cells GROUP BY table_name, column_name, value
QUALIFY value <> usual_value
