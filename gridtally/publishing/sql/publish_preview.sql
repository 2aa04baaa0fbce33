-- The numbers of the daily tab whose fresh value differs from the published one.
WITH winners AS (
    SELECT *, row_no IS NULL AS is_fresh
    FROM daily_tab_rows
    QUALIFY row_number() OVER (
        PARTITION BY settlement_date, lead_party_name, is_fresh
        ORDER BY row_no DESC, lead_party_id DESC NULLS LAST, daily_output_mwh DESC
    ) = 1
)
SELECT
    settlement_date, lead_party_name, column_name,
    max(number) FILTER (NOT is_fresh) AS published,
    max(number) FILTER (is_fresh) AS fresh
FROM winners UNPIVOT INCLUDE NULLS (number FOR column_name IN (
    daily_output_mwh, peak_active_units, peak_capacity_mw, avg_load_factor, peak_load_factor,
    active_periods, daily_revenue_gbp, avg_price_achieved
))
GROUP BY ALL
HAVING count(*) = 2
    AND published IS DISTINCT FROM fresh
    AND coalesce(abs(fresh - published) > 1e-9 * abs(published), true)
