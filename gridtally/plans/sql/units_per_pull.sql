-- One register row for each unit and pull, with capacities as numbers.
SELECT
    elexonBmUnit AS elexon_bm_unit,
    nationalGridBmUnit AS national_grid_bm_unit,
    leadPartyName AS lead_party_name,
    leadPartyId AS lead_party_id,
    fuelType AS fuel_type,
    bmUnitType AS bm_unit_type,
    TRY_CAST(regexp_extract(generationCapacity, '^[ 0-9.eE+-]+$') AS DOUBLE) AS generation_capacity,
    TRY_CAST(regexp_extract(demandCapacity, '^[ 0-9.eE+-]+$') AS DOUBLE) AS demand_capacity,
    interconnectorId AS interconnector_id,
    ingested_at
FROM units
WHERE elexonBmUnit IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY elexonBmUnit, ingested_at
    ORDER BY nationalGridBmUnit DESC NULLS LAST, leadPartyName DESC NULLS LAST,
        leadPartyId DESC NULLS LAST, fuelType DESC NULLS LAST, bmUnitType DESC NULLS LAST,
        generationCapacity DESC NULLS LAST, demandCapacity DESC NULLS LAST,
        interconnectorId DESC NULLS LAST
) = 1
