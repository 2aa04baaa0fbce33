-- Current readings above five times their unit's 95th percentile.
WITH usual AS (
    SELECT bm_unit, list_sort(list(quantity_mwh))[(95 * count(*) + 99) // 100] AS usual_mwh
    FROM stage_readings
    WHERE quantity_mwh > 0
    GROUP BY bm_unit
    HAVING count(*) >= 48
)
SELECT
    settlement_date, settlement_period, bm_unit, quantity_mwh, usual_mwh,
    quantity_mwh / usual_mwh AS ratio
FROM stage_readings
JOIN usual USING (bm_unit)
WHERE quantity_mwh > 5 * usual_mwh
