-- Half hours per operator name by why their load factor is withheld or reported.
WITH reasons AS (
    SELECT *, CASE
        WHEN running_capacity_mw IS NULL THEN 'no_capacity'
        WHEN running_capacity_mw <= 0 THEN 'capacity_not_positive'
        WHEN load_factor IS NULL THEN 'above_limit'
        ELSE 'reported'
    END AS reason
    FROM operator_period
)
SELECT
    lead_party_name, reason,
    count(*) AS row_count,
    sum(total_output_mwh) AS output_mwh,
    count(*) / sum(count(*)) OVER (PARTITION BY lead_party_name) AS row_share,
    max(total_output_mw / if(running_capacity_mw > 0, running_capacity_mw, NULL)) AS peak_ratio
FROM reasons
GROUP BY lead_party_name, reason
