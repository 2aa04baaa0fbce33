-- Unbroken spells of prices below zero.
WITH negative AS (
    SELECT *, start_time IS DISTINCT FROM lag(end_time) OVER (ORDER BY start_time) AS is_start
    FROM period_prices
    JOIN period_times USING (settlement_date, settlement_period)
    LEFT JOIN national_period USING (settlement_date, settlement_period)
    WHERE price < 0
)
SELECT
    min(start_time) AS start_time,
    max(end_time) AS end_time,
    count(*) AS periods,
    min(price) AS lowest_price,
    coalesce(sum(national_output_mwh), 0) AS output_mwh,
    coalesce(sum(national_output_mwh * price), 0) AS market_value_gbp
FROM (SELECT *, sum(is_start::INT) OVER (ORDER BY start_time) AS run FROM negative)
GROUP BY run
