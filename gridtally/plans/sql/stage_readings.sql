-- The latest-ingested row of each date, period and unit.
SELECT
    settlementDate::DATE AS settlement_date,
    settlementPeriod AS settlement_period,
    bmUnit AS bm_unit,
    nationalGridBmUnitId AS national_grid_bm_unit,
    quantity AS quantity_mwh,
    psrType AS psr_type,
    halfHourEndTime AS half_hour_end_time,
    ingested_at
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY settlementDate, settlementPeriod, bmUnit
    ORDER BY ingested_at DESC, quantity DESC NULLS LAST, nationalGridBmUnitId DESC NULLS LAST,
        psrType DESC NULLS LAST, halfHourEndTime DESC NULLS LAST
) = 1
