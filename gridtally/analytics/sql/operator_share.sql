-- Each operator's share of each half hour.
SELECT
    settlement_date, settlement_period, lead_party_name, lead_party_id, total_output_mwh,
    total_output_mwh / sum(total_output_mwh) OVER (PARTITION BY settlement_date, settlement_period)
        AS market_share,
    market_share * market_share AS share_squared
FROM operator_period
