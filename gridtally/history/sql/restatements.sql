-- Readings that were revised at least once.
SELECT
    settlement_date, settlement_period, bm_unit,
    count(*) AS pulls,
    count(*) FILTER (is_revision) AS revisions,
    first(mwh ORDER BY ingested_at) AS first_mwh,
    last(mwh ORDER BY ingested_at) AS latest_mwh,
    latest_mwh - first_mwh AS delta_mwh,
    max(ingested_at) FILTER (is_revision) AS last_revised_at
FROM pull_values
GROUP BY settlement_date, settlement_period, bm_unit
HAVING revisions > 0
