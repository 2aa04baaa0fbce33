-- What merging does to each tab.
WITH keys (tab, settlement_date, stored, fresh) AS (
    SELECT 'operator_daily', settlement_date, count(row_no), count(*) - count(row_no)
    FROM daily_tab_rows
    GROUP BY settlement_date, lead_party_name
    UNION ALL
    SELECT 'fuel_mix', settlement_date, count(row_no), count(*) - count(row_no)
    FROM fuel_tab_rows
    GROUP BY settlement_date, settlement_period, lead_party_name, fuel_type
)
SELECT
    tab,
    coalesce(sum(stored), 0)::BIGINT AS existing_rows,
    coalesce(sum(fresh), 0)::BIGINT AS fresh_rows,
    count(stored) AS combined_rows,
    count(*) FILTER (stored = 0) AS inserted_keys,
    count(*) FILTER (stored > 0 AND fresh > 0) AS replaced_keys,
    count(*) FILTER (fresh = 0) AS kept_keys,
    min(settlement_date) AS first_date,
    max(settlement_date) AS last_date
FROM (SELECT unnest(['operator_daily', 'fuel_mix']) AS tab)
LEFT JOIN keys USING (tab)
GROUP BY ALL
