-- What each price provider sent per date.
SELECT
    settlementDate::DATE AS settlement_date,
    dataProvider AS data_provider,
    count(*) AS row_count,
    count(DISTINCT settlementPeriod) AS periods,
    count(*) - count(price) AS null_prices,
    count(*) FILTER (price = 0) AS zero_prices,
    sum(volume) AS traded_volume_mwh,
    coalesce(bool_or(price <> 0), false) AS is_live
FROM prices
GROUP BY ALL
