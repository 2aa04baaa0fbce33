-- Each operator name's main fuel and the concentration of its fuels.
WITH fuels AS (
    SELECT
        lead_party_name, fuel_type, is_physical,
        sum(quantity_mwh) AS mwh,
        mwh / sum(mwh) OVER (PARTITION BY lead_party_name) AS share
    FROM generation
    GROUP BY 1, 2, 3
)
SELECT
    lead_party_name,
    sum(mwh) AS output_mwh,
    count(*) AS fuel_count,
    first(fuel_type ORDER BY round(mwh, 3) DESC, fuel_type) AS main_fuel,
    first(share ORDER BY round(mwh, 3) DESC, fuel_type) AS main_fuel_share,
    sum(if(is_physical, share, 0)) AS physical_share,
    sum(share * share) AS fuel_hhi
FROM fuels
GROUP BY ALL
