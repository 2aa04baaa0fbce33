-- The dashboard's views of the seven dates that end on the last one with generation.
WITH points AS (
    SELECT
        'operator_output' AS view_name, lead_party_name AS series, NULL::INT AS settlement_period,
        settlement_date, total_output_mwh AS figure
    FROM operator_period
    UNION ALL SELECT 'load_factor', lead_party_name, NULL, settlement_date, load_factor
    FROM operator_period
    UNION ALL SELECT 'market_value', lead_party_name, NULL, settlement_date, estimated_revenue_gbp
    FROM operator_revenue
    UNION ALL SELECT 'fuel_mix', fuel_type, settlement_period, settlement_date, fuel_output_mwh
    FROM fuel_mix
    UNION ALL SELECT 'national_output', NULL, settlement_period, settlement_date, national_output_mwh
    FROM national_period
    UNION ALL SELECT 'concentration', NULL, settlement_period, settlement_date, hhi
    FROM national_period
), recent AS (
    FROM points WHERE settlement_date > (SELECT max(settlement_date) - 7 FROM national_period)
), market AS (
    SELECT settlement_period, count(*) AS days FROM recent WHERE view_name = 'concentration'
    GROUP BY ALL
)
SELECT
    view_name, series, settlement_period,
    CASE
        WHEN view_name = 'fuel_mix' THEN 2 * sum(figure) / max(days)
        WHEN view_name IN ('operator_output', 'market_value') THEN sum(figure)
        ELSE avg(figure)
    END AS value,
    count(DISTINCT settlement_date) AS day_count
FROM recent
LEFT JOIN market USING (settlement_period)
GROUP BY 1, 2, 3
