-- Dated versions of each unit's owner, fuel and capacity.
WITH starts AS (
    SELECT *
    FROM units_per_pull
    QUALIFY (lead_party_name, lead_party_id, fuel_type, generation_capacity) IS DISTINCT FROM
        lag((lead_party_name, lead_party_id, fuel_type, generation_capacity))
        OVER (PARTITION BY elexon_bm_unit ORDER BY ingested_at)
)
SELECT
    elexon_bm_unit,
    (row_number() OVER in_order)::INT AS version_no,
    lead_party_name, lead_party_id, fuel_type, generation_capacity,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY elexon_bm_unit ORDER BY ingested_at)
