-- Each unit's steps between adjacent periods of a date.
WITH steps AS (
    SELECT
        bm_unit,
        2 * later.quantity_mwh - 2 * earlier.quantity_mwh AS ramp,
        earlier.quantity_mwh <= 0 AND later.quantity_mwh > 0 AS is_start
    FROM stage_readings AS earlier
    JOIN stage_readings AS later USING (bm_unit, settlement_date)
    WHERE later.settlement_period = earlier.settlement_period::BIGINT + 1
)
SELECT
    bm_unit,
    count(*) AS step_count,
    greatest(max(ramp), 0) AS max_up_mw,
    greatest(-min(ramp), 0) AS max_down_mw,
    avg(abs(ramp)) AS mean_abs_ramp_mw,
    count(*) FILTER (is_start) AS starts
FROM steps
WHERE ramp IS NOT NULL
GROUP BY ALL
