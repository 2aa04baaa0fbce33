-- Once caught up, the live table holds the staged values.
SELECT settlement_date, settlement_period, bm_unit, quantity_mwh, ingested_at FROM stage_readings
