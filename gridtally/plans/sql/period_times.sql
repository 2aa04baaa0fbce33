-- The real periods of every date from the first to the last of readings and prices.
WITH seen AS (
    SELECT settlementDate::DATE AS day FROM readings UNION SELECT settlementDate::DATE FROM prices
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS midnight FROM seen
), starts AS (
    SELECT
        midnight::DATE AS settlement_date,
        unnest(range(
            timezone('Europe/London', midnight),
            timezone('Europe/London', midnight + INTERVAL 1 DAY),
            INTERVAL 30 MINUTE
        )) AS start_time
    FROM days
)
SELECT
    settlement_date,
    (row_number() OVER (PARTITION BY settlement_date ORDER BY start_time))::INT
        AS settlement_period,
    start_time,
    start_time + INTERVAL 30 MINUTE AS end_time,
    strftime(timezone('Europe/London', start_time), '%H:%M') AS local_start,
    (count(*) OVER (PARTITION BY settlement_date))::INT AS periods_in_day
FROM starts
