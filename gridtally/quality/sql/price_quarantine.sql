-- Every live price row with its verdict.
WITH judged AS (
    SELECT *, CASE
        WHEN price_gbp_per_mwh IS NULL THEN 'missing'
        WHEN price_gbp_per_mwh NOT BETWEEN -200 AND 5000 THEN 'out_of_range'
    END AS fault
    FROM stage_prices
)
SELECT
    settlement_date, settlement_period, price_gbp_per_mwh, ingested_at,
    coalesce(fault, if(row_number() OVER latest_first = 1, 'clean', 'repeated')) AS verdict
FROM judged
WINDOW latest_first AS (
    PARTITION BY settlement_date, settlement_period, fault
    ORDER BY ingested_at DESC, price_gbp_per_mwh DESC
)
