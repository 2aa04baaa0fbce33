-- Domestic plant as a full grid of half hours and fuels.
WITH plant AS (
    SELECT * FROM generation WHERE is_physical
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT fuel_type) FROM plant)) AS fuel_type
    FROM (SELECT DISTINCT settlement_date, settlement_period FROM plant)
)
SELECT
    settlement_date, settlement_period, fuel_type,
    2 * coalesce(sum(quantity_mwh), 0) AS output_mw,
    output_mw / sum(output_mw) OVER (PARTITION BY settlement_date, settlement_period)
        AS physical_share
FROM grid
LEFT JOIN plant USING (settlement_date, settlement_period, fuel_type)
GROUP BY 1, 2, 3
