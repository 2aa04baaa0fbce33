-- Each operator's output per fuel, beside what other names' plant made in the same half hours.
WITH plant AS (
    SELECT
        settlement_date, settlement_period, fuel_type, lead_party_name,
        sum(greatest(quantity_mwh, 0)) AS mwh, sum(generation_capacity) AS capacity
    FROM attribute_readings
    WHERE quantity_mwh IS NOT NULL AND lead_party_name IS NOT NULL AND generation_capacity > 0
        AND fuel_type NOT IN ('TRADING/AGGREGATOR', 'UNCLASSIFIED') AND fuel_type NOT LIKE 'INT%'
        AND round(2 * greatest(quantity_mwh, 0) / generation_capacity, 9) <= 1.5
    GROUP BY ALL
), compared AS (
    SELECT *, capacity * sum(mwh) OVER peers / sum(capacity) OVER peers AS expected
    FROM plant
    WINDOW peers AS (
        PARTITION BY settlement_date, settlement_period, fuel_type
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT
    lead_party_name, fuel_type,
    count(*) AS periods,
    sum(mwh) AS output_mwh,
    sum(expected) AS expected_mwh,
    output_mwh / nullif(expected_mwh, 0) AS performance,
    sum(mwh * price) AS market_value_gbp,
    sum(expected * price) AS expected_value_gbp
FROM compared
LEFT JOIN period_prices USING (settlement_date, settlement_period)
WHERE expected IS NOT NULL
GROUP BY 1, 2
