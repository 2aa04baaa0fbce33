-- Output per operator name, fuel and half hour.
SELECT
    settlement_date, settlement_period, lead_party_name, fuel_type,
    sum(quantity_mwh) AS fuel_output_mwh,
    count(*) AS active_units
FROM generation
GROUP BY ALL
