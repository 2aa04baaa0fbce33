-- Every landed response with its outcome, and its records if it is good.
WITH landed AS (
    SELECT 'readings' AS feed, * FROM reading_responses
    UNION ALL BY NAME SELECT 'prices' AS feed, * FROM price_responses
    UNION ALL BY NAME SELECT 'units' AS feed, * FROM unit_responses
), parsed AS (
    -- DuckDB also takes trailing commas, NaN and Infinity, which are not JSON.
    SELECT *, if(
        NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'),
            '(?i),\s*[]}]|nan|inf'),
        TRY_CAST(body AS JSON), NULL
    ) AS document
    FROM landed
), opened AS (
    SELECT *, if(json_type(document) = 'OBJECT', document -> '$.data', document) AS payload
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status IN (429, 500, 502, 503, 504) THEN 'retryable'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_json'
        WHEN json_type(document) = 'OBJECT' AND coalesce(json_type(payload), 'NULL') = 'NULL'
            THEN 'no_data'
        WHEN json_type(payload) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(payload, '$[*]'))
            THEN if(json_type(document) = 'ARRAY', 'list', 'envelope')
        ELSE 'bad_type'
    END AS outcome
    FROM opened
)
SELECT
    feed, response_id, request_date::DATE AS request_date, request_period, pulled_at, outcome,
    if(outcome IN ('list', 'envelope'), json_extract(payload, '$[*]'), NULL) AS records,
    timezone('UTC', max(pulled_at) OVER (PARTITION BY feed))::DATE AS today
FROM judged
