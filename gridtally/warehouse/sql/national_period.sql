-- National output and concentration per half hour.
SELECT
    settlement_date, settlement_period,
    sum(total_output_mwh) AS national_output_mwh,
    count(DISTINCT lead_party_name) AS active_operators,
    sum(share_squared) AS hhi
FROM operator_share
GROUP BY ALL
