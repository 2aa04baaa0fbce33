-- The fresh and stored rows of the daily tab, typed. Only stored ones have a row_no.
WITH numbers AS (
    SELECT
        row_no,
        max(number) FILTER (column_name = 'daily_output_mwh') AS daily_output_mwh,
        max(whole) FILTER (column_name = 'peak_active_units') AS peak_active_units,
        max(number) FILTER (column_name = 'peak_capacity_mw') AS peak_capacity_mw,
        max(number) FILTER (column_name = 'avg_load_factor') AS avg_load_factor,
        max(number) FILTER (column_name = 'peak_load_factor') AS peak_load_factor,
        max(whole) FILTER (column_name = 'active_periods') AS active_periods,
        max(number) FILTER (column_name = 'daily_revenue_gbp') AS daily_revenue_gbp,
        max(number) FILTER (column_name = 'avg_price_achieved') AS avg_price_achieved
    FROM sheet_cells
    WHERE tab = 'operator_daily'
    GROUP BY ALL
)
SELECT * REPLACE (
    settlement_date::VARCHAR AS settlement_date,
    nullif(lead_party_name, '') AS lead_party_name,
    nullif(lead_party_id, '') AS lead_party_id,
    is_physical_generator::VARCHAR AS is_physical_generator
)
FROM operator_daily
UNION ALL BY NAME
SELECT
    nullif(settlement_date, '') AS settlement_date,
    nullif(lead_party_name, '') AS lead_party_name,
    nullif(lead_party_id, '') AS lead_party_id,
    numbers.*
FROM sheet_operator_daily
JOIN numbers USING (row_no)
