-- The merged fuel tab.
SELECT * EXCLUDE (row_no)
FROM fuel_tab_rows
QUALIFY row_number() OVER (
    PARTITION BY settlement_date, settlement_period, lead_party_name, fuel_type
    ORDER BY row_no DESC NULLS FIRST, fuel_output_mwh DESC
) = 1
