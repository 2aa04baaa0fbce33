-- Every record of every good response, with its dates and numbers read.
WITH unnested AS (
    SELECT * EXCLUDE (records), unnest(records) AS record
    FROM (
        SELECT *, bool_and(records IS NOT NULL) OVER (PARTITION BY feed, request_date, pulled_at)
            AS pull_counts
        FROM judged_responses
    )
), numbers AS (
    SELECT *, list_transform(
        json_extract_string(record, ['settlementPeriod', 'quantity', 'price', 'volume']),
        lambda text: TRY_CAST(regexp_extract(text, '^[ 0-9.eE+-]+$') AS DOUBLE)
    ) AS number
    FROM unnested
)
SELECT
    * EXCLUDE (number),
    TRY_CAST(regexp_extract(record ->> 'settlementDate', '^\d{4}-\d\d-\d\d$') AS DATE)
        AS settlement_date,
    TRY_CAST(if(number[1] = floor(number[1]), number[1], NULL) AS INT) AS settlement_period,
    number[2] AS quantity,
    number[3] AS price,
    number[4] AS volume
FROM numbers
