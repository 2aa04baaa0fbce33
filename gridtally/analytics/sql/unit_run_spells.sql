-- Each unit's unbroken runs of output.
WITH running AS (
    SELECT
        *,
        start_time IS DISTINCT FROM lag(end_time) OVER (PARTITION BY bm_unit ORDER BY start_time)
            AS is_start
    FROM stage_readings
    JOIN period_times USING (settlement_date, settlement_period)
    WHERE quantity_mwh > 0
), numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY bm_unit ORDER BY start_time) AS run FROM running
)
SELECT
    bm_unit,
    min(start_time) AS start_time,
    max(end_time) AS end_time,
    count(*) AS periods,
    sum(quantity_mwh) AS output_mwh,
    2 * max(quantity_mwh) AS peak_mw
FROM numbered
GROUP BY bm_unit, run
