-- The latest register row of each unit.
SELECT *
FROM units_per_pull
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY elexon_bm_unit)
