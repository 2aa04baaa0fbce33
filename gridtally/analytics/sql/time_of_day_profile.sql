-- Output per operator name and period number.
SELECT
    lead_party_name, settlement_period,
    sum(quantity_mwh) AS output_mwh,
    count(DISTINCT settlement_date) AS active_days,
    output_mwh / sum(output_mwh) OVER (PARTITION BY lead_party_name) AS output_share,
    2 * output_mwh / active_days AS avg_mw
FROM generation
GROUP BY lead_party_name, settlement_period
