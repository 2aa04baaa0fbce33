-- How late each date's pulls came, and which readings they added or dropped.
WITH keys AS (
    SELECT
        settlement_date,
        min(ingested_at) > min(min(ingested_at)) OVER (PARTITION BY settlement_date) AS is_late,
        max(ingested_at) < max(max(ingested_at)) OVER (PARTITION BY settlement_date) AS is_withdrawn
    FROM pull_values
    GROUP BY settlement_date, settlement_period, bm_unit
), key_counts AS (
    SELECT
        settlement_date,
        count(*) AS key_count,
        count(*) FILTER (is_late) AS late_keys,
        count(*) FILTER (is_withdrawn) AS withdrawn_keys
    FROM keys
    GROUP BY ALL
)
SELECT
    settlement_date,
    count(DISTINCT ingested_at) AS pulls,
    min(lag_days) AS first_lag_days,
    max(lag_days) AS last_lag_days,
    key_count, late_keys, withdrawn_keys,
    max(lag_days) FILTER (previous_at IS NULL OR is_revision) AS last_change_lag_days
FROM pull_values
JOIN key_counts USING (settlement_date)
GROUP BY ALL
