-- Each fuel's share of each date, and the concentration of its supply.
WITH shared AS (
    SELECT
        *,
        sum(quantity_mwh) OVER (PARTITION BY settlement_date) AS date_mwh,
        sum(quantity_mwh) OVER (PARTITION BY settlement_date, fuel_type) AS fuel_mwh,
        sum(quantity_mwh) OVER (PARTITION BY settlement_date, fuel_type, lead_party_name) AS own_mwh
    FROM generation
)
SELECT
    settlement_date, fuel_type,
    sum(quantity_mwh) AS output_mwh,
    sum(quantity_mwh / date_mwh) AS fuel_share,
    count(DISTINCT bm_unit) AS active_units,
    sum(quantity_mwh / fuel_mwh * own_mwh / fuel_mwh) AS hhi
FROM shared
GROUP BY ALL
