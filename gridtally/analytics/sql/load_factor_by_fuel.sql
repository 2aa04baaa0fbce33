-- Unit load factors per fuel.
SELECT
    fuel_type,
    count(unit_load_factor) AS usable_readings,
    count(*) - count(unit_load_factor) AS withheld_readings,
    avg(unit_load_factor) AS avg_load_factor,
    sum(unit_load_factor * generation_capacity)
        / sum(generation_capacity) FILTER (unit_load_factor IS NOT NULL) AS weighted_load_factor,
    median(unit_load_factor) AS median_load_factor
FROM generation
GROUP BY ALL
