-- The paths and JSON types in each feed's records.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, feed, pulled_at, record FROM landed_records
), nodes (id, feed, pulled_at, path, node) AS (
    SELECT id, feed, pulled_at, NULL::VARCHAR, record FROM numbered
    UNION ALL
    SELECT nodes.id, feed, pulled_at, concat_ws('.', nodes.path, member.key), member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
)
SELECT
    feed, path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'NULL' THEN 'null'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'list'
        ELSE 'number'
    END AS json_type,
    count(DISTINCT id) AS record_count,
    min(pulled_at) AS first_seen,
    max(pulled_at) AS last_seen
FROM nodes
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
