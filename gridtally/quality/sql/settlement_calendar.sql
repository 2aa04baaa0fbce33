-- The periods of the readings' date range.
SELECT *
FROM period_times
WHERE settlement_date >= (SELECT min(settlementDate)::DATE FROM readings)
    AND settlement_date <= (SELECT max(settlementDate)::DATE FROM readings)
