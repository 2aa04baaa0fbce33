-- The daily mart, with the dates marked that late pulls touched.
SELECT *, settlement_date IN (
    SELECT settlementDate::DATE
    FROM readings
    WHERE ingested_at >= TIMESTAMPTZ '2026-11-04 00:00:00Z'
) AS refreshed
FROM operator_daily
