-- The state of today's requests for each period of the lookback.
WITH todays AS (
    SELECT request_date AS settlement_date, request_period AS settlement_period, response_id,
        records AS items, today
    FROM judged_responses
    WHERE feed = 'readings' AND timezone('UTC', pulled_at)::DATE = today
), days AS (
    SELECT unnest(generate_series(max(today) - 24, max(today), INTERVAL 1 DAY)) AS midnight
    FROM todays
), grid AS (
    SELECT midnight::DATE AS settlement_date, unnest(generate_series(1, (
        epoch(timezone('Europe/London', midnight + INTERVAL 1 DAY))
        - epoch(timezone('Europe/London', midnight))
    )::INT // 1800))::INT AS settlement_period
    FROM days
)
SELECT
    settlement_date, settlement_period,
    count(response_id) AS responses,
    coalesce(sum(len(items)), 0)::BIGINT AS records,
    CASE
        WHEN responses = 0 THEN 'missing'
        WHEN count(items) < responses THEN 'failed'
        WHEN records = 0 THEN 'empty'
        ELSE 'done'
    END AS state
FROM grid
LEFT JOIN todays USING (settlement_date, settlement_period)
GROUP BY settlement_date, settlement_period
