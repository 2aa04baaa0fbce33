-- Runs of served periods that a unit missed on a date on which it reported.
WITH missing AS (
    SELECT bm_unit, settlement_date, settlement_period
    FROM (SELECT DISTINCT bm_unit, settlement_date FROM stage_readings)
    JOIN (SELECT DISTINCT settlement_date, settlement_period FROM stage_readings)
        USING (settlement_date)
    EXCEPT SELECT bm_unit, settlement_date, settlement_period FROM stage_readings
), runs AS (
    SELECT *, settlement_period - row_number() OVER (
        PARTITION BY bm_unit, settlement_date ORDER BY settlement_period
    ) AS run
    FROM missing
)
SELECT
    bm_unit, settlement_date,
    min(settlement_period) AS first_period,
    max(settlement_period) AS last_period,
    count(*) AS missing_periods
FROM runs
GROUP BY bm_unit, settlement_date, run
