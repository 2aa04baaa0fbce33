-- Output per operator name over each date and the six before it.
WITH days AS (
    SELECT settlement_date, lead_party_name, sum(quantity_mwh) AS daily_mwh
    FROM generation
    GROUP BY ALL
)
SELECT
    *,
    sum(daily_mwh) OVER own_week AS rolling_mwh,
    count(*) OVER own_week AS rolling_days,
    rolling_mwh / sum(daily_mwh) OVER (ORDER BY settlement_date RANGE INTERVAL 6 DAY PRECEDING)
        AS rolling_share,
    (
        SELECT daily_mwh
        FROM days AS earlier
        WHERE earlier.settlement_date = days.settlement_date - 7
            AND earlier.lead_party_name IS NOT DISTINCT FROM days.lead_party_name
    ) AS week_before_mwh
FROM days
WINDOW own_week AS (
    PARTITION BY lead_party_name ORDER BY settlement_date RANGE INTERVAL 6 DAY PRECEDING
)
