-- The state of each feed in each day's run.
WITH pulled AS (
    SELECT
        timezone('UTC', pulled_at)::DATE AS run_date, feed, request_date, pulled_at,
        bool_or(records IS NULL) AS rejected, sum(len(records)) AS record_count
    FROM judged_responses
    GROUP BY ALL
), feeds AS (
    SELECT
        run_date, feed,
        count(pulled_at) AS pulls,
        count(*) FILTER (rejected) AS rejected_pulls,
        coalesce(sum(record_count) FILTER (NOT rejected), 0)::BIGINT AS records,
        CASE
            WHEN pulls = 0 THEN 'absent'
            WHEN rejected_pulls = pulls THEN 'dead'
            WHEN rejected_pulls > 0 THEN 'broken'
            WHEN records = 0 THEN 'empty'
            ELSE 'ok'
        END AS status,
        min(request_date) FILTER (rejected) AS first_failed_date
    FROM (SELECT DISTINCT run_date, unnest(['readings', 'prices', 'units']) AS feed FROM pulled)
    LEFT JOIN pulled USING (run_date, feed)
    GROUP BY 1, 2
)
SELECT *, bool_and(status IN ('ok', 'empty')) OVER (PARTITION BY run_date) AS run_passed FROM feeds
