-- Named operators over all dates.
SELECT
    lead_party_name,
    sum(total_output_mwh) AS output_mwh,
    output_mwh / (SELECT sum(quantity_mwh) FROM generation) AS market_share,
    rank() OVER (ORDER BY round(output_mwh, 3) DESC) AS output_rank,
    count(DISTINCT settlement_date) AS active_days,
    avg(load_factor) AS avg_load_factor,
    sum(total_output_mwh * price) AS market_value_gbp,
    market_value_gbp / sum(total_output_mwh) FILTER (price IS NOT NULL) AS achieved_price
FROM operator_period
LEFT JOIN period_prices USING (settlement_date, settlement_period)
WHERE lead_party_name IS NOT NULL
GROUP BY lead_party_name
