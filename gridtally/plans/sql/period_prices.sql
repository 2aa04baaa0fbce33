-- One price for each priced half hour.
SELECT settlement_date, settlement_period, avg(price_gbp_per_mwh) AS price
FROM stage_prices
WHERE price_gbp_per_mwh IS NOT NULL
GROUP BY ALL
