-- The output feed's volume and lag per UTC day of ingestion.
SELECT
    timezone('UTC', day::TIMESTAMP) AS window_start,
    count(*) AS row_count,
    count(*) - count(quantity) AS null_quantities,
    min(settlementDate::DATE) AS oldest_date,
    max(settlementDate::DATE) AS newest_date,
    (day - newest_date)::INT AS min_lag_days,
    (day - oldest_date)::INT AS max_lag_days
FROM (SELECT *, timezone('UTC', ingested_at)::DATE AS day FROM readings)
GROUP BY day
