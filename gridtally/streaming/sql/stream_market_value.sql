-- Half-hourly output per operator name, valued where there is a price.
SELECT
    settlement_date, settlement_period, lead_party_name,
    mwh AS output_mwh,
    price AS price_gbp_per_mwh,
    mwh * price AS market_value_gbp
FROM valued_output
