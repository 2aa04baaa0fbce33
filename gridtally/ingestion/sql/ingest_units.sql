-- The register after its newest complete pull is loaded.
SELECT
    record ->> 'elexonBmUnit' AS elexon_bm_unit,
    record ->> 'nationalGridBmUnit' AS national_grid_bm_unit,
    record ->> 'leadPartyName' AS lead_party_name,
    record ->> 'leadPartyId' AS lead_party_id,
    record ->> 'fuelType' AS fuel_type,
    record ->> 'bmUnitType' AS bm_unit_type,
    record ->> 'generationCapacity' AS generation_capacity,
    record ->> 'demandCapacity' AS demand_capacity,
    record ->> 'interconnectorId' AS interconnector_id,
    pulled_at AS ingested_at
FROM winning_records
WHERE feed = 'units'
