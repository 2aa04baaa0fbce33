-- Each registered unit's load factors per date.
WITH days AS (
    SELECT
        bm_unit, settlement_date,
        count(*) AS metered_periods,
        count(*) FILTER (quantity_mwh > 0) AS running_periods,
        coalesce(sum(quantity_mwh) FILTER (quantity_mwh > 0), 0) AS output_mwh,
        generation_capacity AS capacity_mw
    FROM attribute_readings
    WHERE quantity_mwh IS NOT NULL
    GROUP BY ALL
), ratios AS (
    SELECT
        *,
        2 * output_mwh / nullif(greatest(capacity_mw, 0) * running_periods, 0) AS running,
        2 * output_mwh / nullif(greatest(capacity_mw, 0) * metered_periods, 0) AS overall
    FROM days
)
SELECT
    * EXCLUDE (running, overall),
    if(round(running, 9) <= 1.5, running, NULL) AS running_load_factor,
    if(round(overall, 9) <= 1.5, overall, NULL) AS overall_load_factor
FROM ratios
