-- What keeping only the latest pull of each date keeps and loses.
WITH marked AS (
    SELECT *, ingested_at = max(ingested_at) OVER (PARTITION BY settlementDate) AS is_kept
    FROM readings
)
SELECT
    settlementDate::DATE AS settlement_date,
    count(DISTINCT ingested_at) AS pulls,
    max(ingested_at) AS kept_ingested_at,
    count(*) FILTER (is_kept) AS rows_kept,
    count(*) FILTER (NOT is_kept) AS rows_dropped,
    count(DISTINCT (settlementPeriod, bmUnit))
        - count(DISTINCT (settlementPeriod, bmUnit)) FILTER (is_kept) AS keys_lost
FROM marked
GROUP BY ALL
