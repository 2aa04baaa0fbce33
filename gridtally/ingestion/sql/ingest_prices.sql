-- The raw price store after the lookback is loaded over it.
WITH fresh AS (
    SELECT
        settlement_date, settlement_period,
        record ->> 'dataProvider' AS data_provider,
        price AS price_gbp_per_mwh,
        volume AS traded_volume_mwh,
        pulled_at AS ingested_at
    FROM winning_records
    WHERE feed = 'prices' AND request_date BETWEEN today - 24 AND today
)
SELECT * FROM fresh
UNION ALL
SELECT settlementDate::DATE, settlementPeriod, dataProvider, price, volume, ingested_at
FROM prices
WHERE settlementDate::DATE NOT IN (SELECT settlement_date FROM fresh)
