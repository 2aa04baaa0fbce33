-- Each date of the raw store after the lookback is loaded over it.
WITH fresh AS (
    SELECT request_date, true, record ->> 'bmUnit', quantity, pulled_at
    FROM winning_records
    WHERE feed = 'readings' AND request_date BETWEEN today - 24 AND today
), stored (settlement_date, replaced, unit, quantity, ingested_at) AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT settlementDate::DATE, false, bmUnit, quantity, ingested_at
    FROM readings
    WHERE settlementDate::DATE NOT IN (SELECT request_date FROM fresh)
)
SELECT
    settlement_date, replaced,
    count(*) AS row_count,
    count(DISTINCT unit) AS unit_count,
    sum(quantity) AS quantity_mwh,
    max(ingested_at) AS last_ingested_at
FROM stored
GROUP BY ALL
