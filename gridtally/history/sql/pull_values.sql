-- Each reading's value in each pull, beside its value in the pull before.
SELECT
    *,
    lag(ingested_at) OVER in_order AS previous_at,
    lag(mwh) OVER in_order AS previous_mwh,
    previous_at IS NOT NULL AND mwh IS DISTINCT FROM previous_mwh AS is_revision,
    (timezone('UTC', ingested_at)::DATE - settlement_date)::INT AS lag_days
FROM (
    SELECT
        settlementDate::DATE AS settlement_date, settlementPeriod AS settlement_period,
        bmUnit AS bm_unit, ingested_at, max(quantity) AS mwh
    FROM readings
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY settlement_date, settlement_period, bm_unit ORDER BY ingested_at)
