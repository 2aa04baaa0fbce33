-- Weekly output with subtotals.
SELECT
    CASE grouping(week_start, fuel_type, lead_party_name)
        WHEN 7 THEN 'total'
        WHEN 3 THEN 'week'
        WHEN 1 THEN 'week_fuel'
        WHEN 2 THEN 'week_operator'
        ELSE 'week_fuel_operator'
    END AS level,
    week_start, fuel_type, lead_party_name,
    sum(quantity_mwh) AS output_mwh,
    count(DISTINCT bm_unit) AS active_units
FROM (SELECT *, date_trunc('week', settlement_date)::DATE AS week_start FROM generation)
GROUP BY GROUPING SETS (
    (), (week_start), (week_start, fuel_type), (week_start, lead_party_name),
    (week_start, fuel_type, lead_party_name)
)
HAVING count(*) > 0
