-- One row per date, operator name and party id.
WITH days AS (
    SELECT
        settlement_date, lead_party_name, lead_party_id,
        sum(total_output_mwh) AS daily_output_mwh,
        max(active_units) AS peak_active_units,
        max(running_capacity_mw) AS peak_capacity_mw,
        avg(load_factor) AS avg_load_factor,
        max(load_factor) AS peak_load_factor,
        count(*) AS active_periods
    FROM operator_period
    GROUP BY ALL
), valued AS (
    SELECT *, (
        SELECT sum(estimated_revenue_gbp)
        FROM operator_revenue
        WHERE settlement_date = days.settlement_date AND lead_party_name = days.lead_party_name
    ) AS daily_revenue_gbp
    FROM days
)
SELECT
    *,
    daily_revenue_gbp / daily_output_mwh AS avg_price_achieved,
    if(lead_party_name IN (SELECT lead_party_name FROM generation WHERE is_physical), 1, 0)
        AS is_physical_generator
FROM valued
