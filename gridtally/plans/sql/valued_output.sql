-- Output per half hour and operator name, with the half hour's price if it has one.
SELECT settlement_date, settlement_period, lead_party_name, price, sum(quantity_mwh) AS mwh
FROM generation
LEFT JOIN period_prices USING (settlement_date, settlement_period)
GROUP BY ALL
