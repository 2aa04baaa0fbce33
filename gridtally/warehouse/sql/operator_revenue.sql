-- Half-hourly output valued at each live price row of its half hour.
SELECT
    settlement_date, settlement_period, lead_party_name, total_output_mwh, price_gbp_per_mwh,
    total_output_mwh * price_gbp_per_mwh AS estimated_revenue_gbp
FROM operator_period
JOIN stage_prices USING (settlement_date, settlement_period)
