WITH RECURSIVE links AS (
    SELECT a.id, b.id AS other FROM dds_clients AS a JOIN dds_clients AS b USING (name) WHERE name <> ''
    UNION
    SELECT a.id, b.id FROM dds_clients AS a JOIN dds_clients AS b USING (website) WHERE website <> ''
), reached AS (
    SELECT id, id AS other FROM dds_clients
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
