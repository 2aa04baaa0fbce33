-- Every unit id of the readings or the register.
SELECT
    coalesce(reading.bm_unit, elexon_bm_unit) AS bm_unit,
    CASE
        WHEN reading.bm_unit IS NULL THEN 'silent'
        WHEN elexon_bm_unit IS NULL THEN 'unregistered'
        ELSE 'matched'
    END AS status,
    lead_party_name,
    count(reading.bm_unit) AS reading_count,
    coalesce(sum(quantity_mwh) FILTER (quantity_mwh > 0), 0) AS export_mwh,
    coalesce(sum(-quantity_mwh) FILTER (quantity_mwh < 0), 0) AS import_mwh,
    min(settlement_date) AS first_date,
    max(settlement_date) AS last_date
FROM stage_readings AS reading
FULL JOIN stage_units ON reading.bm_unit = elexon_bm_unit
GROUP BY ALL
