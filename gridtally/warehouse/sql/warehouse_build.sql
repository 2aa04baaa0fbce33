-- Rows and energy per mart and date, beside the mart's number of failed checks.
WITH mart_rows (mart, settlement_date, mwh) AS (
    SELECT 'operator_period', settlement_date, total_output_mwh FROM operator_period
    UNION ALL SELECT 'fuel_mix', settlement_date, fuel_output_mwh FROM fuel_mix
    UNION ALL SELECT 'national_period', settlement_date, national_output_mwh FROM national_period
    UNION ALL SELECT 'operator_revenue', settlement_date, total_output_mwh FROM operator_revenue
    UNION ALL SELECT 'operator_daily', settlement_date, daily_output_mwh FROM operator_daily
)
SELECT
    mart, settlement_date,
    count(*) AS row_count,
    sum(mwh) AS output_mwh,
    (SELECT count(*) FROM quality_report WHERE model = mart AND NOT passed) AS failed_checks
FROM mart_rows
GROUP BY mart, settlement_date
