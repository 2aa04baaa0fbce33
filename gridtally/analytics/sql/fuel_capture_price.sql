-- The price that each fuel achieved, against the mean price.
WITH fuels AS (
    SELECT
        fuel_type,
        sum(quantity_mwh) AS priced_mwh,
        sum(quantity_mwh * price) / priced_mwh AS achieved_price,
        (
            SELECT avg(price)
            FROM period_prices
            SEMI JOIN generation USING (settlement_date, settlement_period)
        ) AS market_price
    FROM generation
    JOIN period_prices USING (settlement_date, settlement_period)
    GROUP BY fuel_type
)
SELECT *, achieved_price / nullif(market_price, 0) AS capture_rate FROM fuels
