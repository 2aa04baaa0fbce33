-- Current readings of registered units, with their present operator.
SELECT
    settlement_date, settlement_period, bm_unit, reading.national_grid_bm_unit, quantity_mwh,
    half_hour_end_time, lead_party_name, lead_party_id, fuel_type, bm_unit_type,
    generation_capacity, interconnector_id, reading.ingested_at
FROM stage_readings AS reading
JOIN stage_units ON bm_unit = elexon_bm_unit
