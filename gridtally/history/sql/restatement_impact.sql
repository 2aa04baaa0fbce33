-- Daily generation per operator name as first reported and as it is now, where they differ.
WITH ends AS (
    SELECT
        settlement_date, bm_unit,
        greatest(first(mwh ORDER BY ingested_at), 0) AS at_first,
        greatest(last(mwh ORDER BY ingested_at), 0) AS at_last
    FROM pull_values
    GROUP BY settlement_date, settlement_period, bm_unit
)
SELECT
    settlement_date, lead_party_name,
    count(*) FILTER (at_first <> at_last) AS changed_readings,
    sum(at_first) AS first_mwh,
    sum(at_last) AS current_mwh,
    round(current_mwh - first_mwh, 3) AS delta_mwh
FROM ends
JOIN stage_units ON bm_unit = elexon_bm_unit
GROUP BY settlement_date, lead_party_name
HAVING changed_readings > 0
