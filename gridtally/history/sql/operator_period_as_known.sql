-- The half-hourly operator mart from rows ingested before 28 October 2026.
WITH known_readings AS (
    SELECT
        settlement_date, settlement_period, bm_unit, last(mwh ORDER BY ingested_at) AS quantity_mwh
    FROM pull_values
    WHERE ingested_at < TIMESTAMPTZ '2026-10-28 00:00:00Z'
    GROUP BY ALL
), known_units AS (
    SELECT *
    FROM units_per_pull
    WHERE ingested_at < TIMESTAMPTZ '2026-10-28 00:00:00Z'
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY elexon_bm_unit)
)
SELECT
    settlement_date, settlement_period, lead_party_name, lead_party_id,
    sum(quantity_mwh) AS total_output_mwh,
    2 * total_output_mwh AS total_output_mw,
    count(*) AS active_units,
    sum(generation_capacity) AS running_capacity_mw,
    if(running_capacity_mw > 0 AND total_output_mw / running_capacity_mw <= 1.5,
        total_output_mw / running_capacity_mw, NULL) AS load_factor
FROM known_readings
JOIN known_units ON bm_unit = elexon_bm_unit
WHERE quantity_mwh > 0
GROUP BY 1, 2, 3, 4
