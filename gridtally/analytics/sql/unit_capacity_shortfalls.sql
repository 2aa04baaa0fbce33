-- Units with output that their registered capacity cannot explain.
SELECT
    bm_unit, lead_party_name, fuel_type,
    generation_capacity AS capacity_mw,
    2 * max(quantity_mwh) AS peak_mw,
    count(*) AS running_periods,
    count(*) - count(unit_load_factor) AS unexplained_periods,
    sum(quantity_mwh) FILTER (unit_load_factor IS NULL) AS unexplained_mwh,
    1 - count(unit_load_factor) / count(*) AS unexplained_share
FROM generation
GROUP BY ALL
HAVING unexplained_periods > 0
