-- Every cell of both tabs' number columns, with its value and its value as a count.
WITH cells AS (
    SELECT 'operator_daily' AS tab, row_no, column_name, cell
    FROM (
        UNPIVOT sheet_operator_daily
        ON COLUMNS(* EXCLUDE (row_no, settlement_date, lead_party_name, lead_party_id, remark))
        INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'fuel_mix', row_no, column_name, cell
    FROM (
        UNPIVOT sheet_fuel_mix ON settlement_period, fuel_output_mwh, active_units
        INTO NAME column_name VALUE cell
    )
)
SELECT
    *,
    TRY_CAST(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
        AS number,
    TRY_CAST(if(number = floor(number), number, NULL) AS BIGINT) AS whole
FROM cells
