-- Readings above zero, with whether they are domestic plant and their usable load factor.
SELECT
    *,
    NOT regexp_matches(fuel_type, '^(INT|TRADING/AGGREGATOR$|UNCLASSIFIED$)') AS is_physical,
    if(generation_capacity > 0 AND 2 * quantity_mwh / generation_capacity <= 1.5,
        2 * quantity_mwh / generation_capacity, NULL) AS unit_load_factor
FROM fuelled_readings
WHERE quantity_mwh > 0
