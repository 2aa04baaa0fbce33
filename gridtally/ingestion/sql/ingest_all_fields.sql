-- Every field of the loaded readings and prices, per request date.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS id, feed, request_date, record
    FROM winning_records
    WHERE feed <> 'units'
), nodes (id, feed, request_date, path, node) AS (
    SELECT id, feed, request_date, NULL::VARCHAR, record FROM numbered
    UNION ALL
    SELECT nodes.id, feed, request_date, concat_ws('.', nodes.path, member.key), member.value
    FROM nodes, json_each(node) AS member
    WHERE json_type(node) = 'OBJECT'
), leaves AS (
    SELECT
        *, if(json_type(node) = 'ARRAY', NULL, node ->> '$') AS text,
        regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'NULL')
)
SELECT
    feed, request_date, path,
    count(DISTINCT id) AS value_count,
    sum(TRY_CAST(text AS DOUBLE)) FILTER (is_number) AS number_sum,
    min(text) FILTER (NOT is_number) AS min_text,
    max(text) FILTER (NOT is_number) AS max_text
FROM leaves
GROUP BY ALL
