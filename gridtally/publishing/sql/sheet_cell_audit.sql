-- Numbers, blanks and unreadable cells per number column.
WITH number_columns (tab, column_name) AS (
    SELECT 'operator_daily', unnest([
        'daily_output_mwh', 'peak_active_units', 'peak_capacity_mw', 'avg_load_factor',
        'peak_load_factor', 'active_periods', 'daily_revenue_gbp', 'avg_price_achieved'
    ])
    UNION ALL SELECT 'fuel_mix', unnest(['settlement_period', 'fuel_output_mwh', 'active_units'])
)
SELECT
    tab, column_name,
    count(number) AS numbers,
    count(*) FILTER (trim(cell, ' ') = '') AS blanks,
    count(cell) - numbers - blanks AS unreadable,
    min(number) AS min_value,
    max(number) AS max_value,
    min(row_no) FILTER (number IS NULL AND trim(cell, ' ') <> '') AS first_bad_row
FROM number_columns
LEFT JOIN sheet_cells USING (tab, column_name)
GROUP BY tab, column_name
