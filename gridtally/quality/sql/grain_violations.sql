-- Keys that occur more than once in live prices or an operator mart.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stage_prices' AS model, settlement_date, settlement_period, NULL AS lead_party_name
        FROM stage_prices
    UNION ALL SELECT 'operator_period', settlement_date, settlement_period, lead_party_name
        FROM operator_period
    UNION ALL SELECT 'operator_revenue', settlement_date, settlement_period, lead_party_name
        FROM operator_revenue
    UNION ALL SELECT 'operator_daily', settlement_date, NULL, lead_party_name FROM operator_daily
)
GROUP BY ALL
HAVING count(*) > 1
