-- The latest live price of each period, under whichever request it came.
SELECT
    settlement_date, settlement_period,
    first(price ORDER BY pulled_at DESC, price DESC NULLS LAST) AS price_gbp_per_mwh,
    max(pulled_at) AS pulled_at,
    NOT bool_or(request_date = settlement_date) AS recovered
FROM landed_records
WHERE feed = 'prices' AND (record ->> 'dataProvider') = 'APXMIDP'
    AND settlement_date IS NOT NULL AND settlement_period IS NOT NULL
GROUP BY ALL
