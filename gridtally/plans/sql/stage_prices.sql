-- The live provider's price rows.
SELECT
    settlementDate::DATE AS settlement_date,
    settlementPeriod AS settlement_period,
    dataProvider AS data_provider,
    price AS price_gbp_per_mwh,
    volume AS traded_volume_mwh,
    ingested_at
FROM prices
WHERE dataProvider = 'APXMIDP'
