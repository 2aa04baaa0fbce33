-- Output, units, capacity and load factor per operator and half hour.
SELECT
    *,
    if(running_capacity_mw > 0 AND total_output_mw / running_capacity_mw <= 1.5,
        total_output_mw / running_capacity_mw, NULL) AS load_factor
FROM (
    SELECT
        settlement_date, settlement_period, lead_party_name, lead_party_id,
        sum(quantity_mwh) AS total_output_mwh,
        2 * sum(quantity_mwh) AS total_output_mw,
        count(*) AS active_units,
        sum(generation_capacity) AS running_capacity_mw
    FROM generation
    GROUP BY ALL
)
