-- Daily market value per operator name, over priced half hours alone.
SELECT
    settlement_date, lead_party_name,
    sum(mwh) AS output_mwh,
    coalesce(sum(mwh) FILTER (price IS NOT NULL), 0) AS priced_mwh,
    priced_mwh / output_mwh AS priced_share,
    sum(mwh * price) AS market_value_gbp,
    market_value_gbp / nullif(priced_mwh, 0) AS achieved_price
FROM valued_output
GROUP BY settlement_date, lead_party_name
