-- Raw rows per date by how their stated end time compares with their period's end.
WITH stated AS (
    SELECT *, if(
        regexp_full_match(halfHourEndTime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?'),
        timezone('UTC', try_strptime(halfHourEndTime[:19], '%Y-%m-%dT%H:%M:%S')), NULL
    ) AS stated_end
    FROM readings
)
SELECT
    settlementDate::DATE AS settlement_date,
    CASE
        WHEN end_time IS NULL THEN 'bad_period'
        WHEN halfHourEndTime IS NULL THEN 'missing'
        WHEN stated_end IS NULL THEN 'unreadable'
        WHEN stated_end = end_time THEN 'match'
        WHEN stated_end = end_time + INTERVAL 1 HOUR THEN 'hour_ahead'
        ELSE 'other'
    END AS verdict,
    count(*) AS row_count,
    count(DISTINCT bmUnit) AS unit_count
FROM stated
LEFT JOIN period_times
    ON settlementDate::DATE = period_times.settlement_date AND settlementPeriod = settlement_period
GROUP BY ALL
