-- The merged daily tab.
SELECT * EXCLUDE (row_no)
FROM daily_tab_rows
QUALIFY row_number() OVER (
    PARTITION BY settlement_date, lead_party_name
    ORDER BY row_no DESC NULLS FIRST, lead_party_id DESC NULLS LAST, daily_output_mwh DESC
) = 1
