-- What becomes of each pull of output when all are applied in time order.
WITH tallied AS (
    SELECT
        request_date, pulled_at,
        count(*) AS responses,
        count(*) - count(judged.records) AS bad_responses,
        coalesce(sum(len(judged.records)), 0)::BIGINT AS records
    FROM judged_responses AS judged
    WHERE feed = 'readings'
    GROUP BY ALL
), stored AS (
    SELECT request_date, pulled_at, count(*) AS size
    FROM winning_records
    WHERE feed = 'readings'
    GROUP BY ALL
)
SELECT
    request_date, pulled_at,
    CASE
        WHEN bad_responses > 0 THEN 'rejected'
        WHEN records = 0 THEN 'empty'
        WHEN size IS NULL THEN 'superseded'
        ELSE 'stored'
    END AS status,
    responses, bad_responses, records,
    coalesce(size, 0) AS stored_rows
FROM tallied
LEFT JOIN stored USING (request_date, pulled_at)
