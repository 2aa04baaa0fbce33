-- The 27 declared checks and their violations.
WITH declared AS (
    SELECT model, check_name, unnest(names) AS column_name
    FROM (VALUES
        ('stage_prices', 'not_null', ['price_gbp_per_mwh']),
        ('stage_prices', 'range', ['price_gbp_per_mwh']),
        ('operator_period', 'not_null', ['settlement_date', 'settlement_period',
            'lead_party_name']),
        ('operator_period', 'range', ['load_factor']),
        ('operator_period', 'unique', ['*']),
        ('fuel_mix', 'not_null', ['settlement_date', 'settlement_period', 'lead_party_name',
            'fuel_type', 'fuel_output_mwh']),
        ('fuel_mix', 'unique', ['*']),
        ('national_period', 'not_null', ['settlement_date', 'settlement_period',
            'national_output_mwh']),
        ('national_period', 'range', ['hhi']),
        ('national_period', 'unique', ['*']),
        ('operator_revenue', 'not_null', ['lead_party_name', 'price_gbp_per_mwh',
            'estimated_revenue_gbp']),
        ('operator_revenue', 'unique', ['*']),
        ('operator_daily', 'not_null', ['settlement_date', 'lead_party_name', 'daily_output_mwh']),
        ('operator_daily', 'range', ['active_periods']),
        ('operator_daily', 'unique', ['*'])
    ) AS checks (model, check_name, names)
)
SELECT
    model, check_name, column_name,
    coalesce(sum(failure.violations), 0)::BIGINT AS violations,
    count(failure.violations) = 0 AS passed
FROM declared
LEFT JOIN check_failures_by_date AS failure USING (model, check_name, column_name)
GROUP BY ALL
