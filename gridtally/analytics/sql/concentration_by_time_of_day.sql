-- The national figures by period number.
SELECT
    settlement_period,
    count(*) AS day_count,
    avg(hhi) AS avg_hhi,
    min(hhi) AS min_hhi,
    max(hhi) AS max_hhi,
    avg(national_output_mwh) AS avg_output_mwh,
    avg(active_operators) AS avg_active_operators
FROM national_period
GROUP BY ALL
