-- Daily flow over each link.
SELECT
    settlement_date, interconnector_id,
    coalesce(sum(quantity_mwh) FILTER (quantity_mwh > 0), 0) AS import_mwh,
    coalesce(sum(-quantity_mwh) FILTER (quantity_mwh < 0), 0) AS export_mwh,
    round(sum(quantity_mwh), 3) AS net_import_mwh,
    count(DISTINCT bm_unit) AS unit_count
FROM fuelled_readings
WHERE starts_with(fuel_type, 'INT') AND quantity_mwh IS NOT NULL
GROUP BY ALL
