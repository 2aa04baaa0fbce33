-- Expected half hours without any reading or without a price.
SELECT
    settlement_date, settlement_period,
    metered.settlement_date IS NOT NULL AS has_readings,
    price IS NOT NULL AS has_price
FROM settlement_calendar
LEFT JOIN (SELECT DISTINCT settlement_date, settlement_period FROM stage_readings) AS metered
    USING (settlement_date, settlement_period)
LEFT JOIN period_prices USING (settlement_date, settlement_period)
WHERE NOT (has_readings AND has_price)
