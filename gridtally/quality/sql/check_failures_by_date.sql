-- The violations of each declared check per date.
SELECT model, settlement_date, check_name, column_name, count(*) AS violations
FROM check_offenders
GROUP BY ALL
