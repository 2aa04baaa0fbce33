-- Raw rows and their energy per date and fate.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY settlementDate, settlementPeriod, bmUnit
        ORDER BY ingested_at DESC, quantity DESC NULLS LAST
    ) AS age
    FROM readings
)
SELECT
    settlementDate::DATE AS settlement_date,
    CASE
        WHEN age > 1 THEN 'superseded'
        WHEN elexon_bm_unit IS NULL THEN 'unregistered'
        WHEN quantity IS NULL THEN 'null_quantity'
        WHEN quantity <= 0 THEN 'not_positive'
        ELSE 'generation'
    END AS fate,
    count(*) AS row_count,
    round(sum(quantity), 3) AS quantity_mwh
FROM ranked
LEFT JOIN stage_units ON bmUnit = elexon_bm_unit
GROUP BY ALL
