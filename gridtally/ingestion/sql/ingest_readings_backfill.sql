-- The readings loaded for 17 October to 2 November 2026.
SELECT
    settlement_date, settlement_period,
    record ->> 'bmUnit' AS bm_unit,
    record ->> 'nationalGridBmUnitId' AS national_grid_bm_unit,
    quantity AS quantity_mwh,
    record ->> 'psrType' AS psr_type,
    record ->> 'halfHourEndTime' AS half_hour_end_time,
    pulled_at AS ingested_at
FROM winning_records
WHERE feed = 'readings' AND request_date BETWEEN DATE '2026-10-17' AND DATE '2026-11-02'
