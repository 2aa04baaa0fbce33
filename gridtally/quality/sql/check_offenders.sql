-- Every violation of a declared check.
WITH required (model, day, period, name, cells) AS (
    SELECT 'stage_prices', settlement_date, settlement_period, NULL::VARCHAR,
        to_json(struct_pack(price_gbp_per_mwh))
        FROM stage_prices
    UNION ALL SELECT 'operator_period', settlement_date, settlement_period, lead_party_name,
        to_json(struct_pack(settlement_date, settlement_period, lead_party_name))
        FROM operator_period
    UNION ALL SELECT 'fuel_mix', settlement_date, settlement_period, lead_party_name,
        to_json(struct_pack(
            settlement_date, settlement_period, lead_party_name, fuel_type, fuel_output_mwh))
        FROM fuel_mix
    UNION ALL SELECT 'national_period', settlement_date, settlement_period, NULL,
        to_json(struct_pack(settlement_date, settlement_period, national_output_mwh))
        FROM national_period
    UNION ALL SELECT 'operator_revenue', settlement_date, settlement_period, lead_party_name,
        to_json(struct_pack(lead_party_name, price_gbp_per_mwh, estimated_revenue_gbp))
        FROM operator_revenue
    UNION ALL SELECT 'operator_daily', settlement_date, NULL, lead_party_name,
        to_json(struct_pack(settlement_date, lead_party_name, daily_output_mwh))
        FROM operator_daily
), bounded (model, column_name, day, period, name, value, low, high) AS (
    SELECT 'stage_prices', 'price_gbp_per_mwh', settlement_date, settlement_period, NULL::VARCHAR,
        price_gbp_per_mwh, -200, 5000 FROM stage_prices
    UNION ALL SELECT 'operator_period', 'load_factor', settlement_date, settlement_period,
        lead_party_name, load_factor, 0, 1.5 FROM operator_period
    UNION ALL SELECT 'national_period', 'hhi', settlement_date, settlement_period, NULL,
        round(hhi, 9), 0, 1 FROM national_period
    UNION ALL SELECT 'operator_daily', 'active_periods', settlement_date, NULL, lead_party_name,
        active_periods, 1, 50 FROM operator_daily
), failures (
    model, check_name, column_name, settlement_date, settlement_period, lead_party_name, value
) AS (
    SELECT model, 'not_null', cell, day, period, name, NULL::DOUBLE
        FROM (SELECT *, unnest(json_keys(cells)) AS cell FROM required)
        WHERE (cells ->> cell) IS NULL
    UNION ALL SELECT model, 'range', column_name, day, period, name, value
        FROM bounded WHERE value NOT BETWEEN low AND high
    UNION ALL SELECT model, 'unique', '*', * EXCLUDE (model)
        FROM grain_violations WHERE model <> 'stage_prices'
    UNION ALL SELECT 'fuel_mix', 'unique', '*', settlement_date, settlement_period,
        lead_party_name, count(*)
        FROM fuel_mix
        GROUP BY settlement_date, settlement_period, lead_party_name, fuel_type, fuel_output_mwh
        HAVING count(*) > 1
    UNION ALL SELECT 'national_period', 'unique', '*', settlement_date, settlement_period,
        NULL, count(*)
        FROM national_period GROUP BY settlement_date, settlement_period HAVING count(*) > 1
)
SELECT * FROM failures
