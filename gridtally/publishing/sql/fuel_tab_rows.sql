-- The fresh and stored rows of the fuel tab, typed. Only stored ones have a row_no.
WITH numbers AS (
    SELECT
        row_no,
        TRY_CAST(max(whole) FILTER (column_name = 'settlement_period') AS INT) AS settlement_period,
        max(number) FILTER (column_name = 'fuel_output_mwh') AS fuel_output_mwh,
        max(whole) FILTER (column_name = 'active_units') AS active_units
    FROM sheet_cells
    WHERE tab = 'fuel_mix'
    GROUP BY ALL
)
SELECT * REPLACE (
    settlement_date::VARCHAR AS settlement_date,
    nullif(lead_party_name, '') AS lead_party_name,
    nullif(fuel_type, '') AS fuel_type
)
FROM fuel_mix
UNION ALL BY NAME
SELECT
    nullif(settlement_date, '') AS settlement_date,
    nullif(lead_party_name, '') AS lead_party_name,
    nullif(fuel_type, '') AS fuel_type,
    numbers.*
FROM sheet_fuel_mix
JOIN numbers USING (row_no)
