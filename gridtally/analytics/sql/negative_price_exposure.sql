-- Output per operator name in half hours priced below zero.
SELECT
    lead_party_name,
    count(*) FILTER (price < 0) AS negative_periods,
    sum(mwh) FILTER (price < 0) AS negative_mwh,
    sum(mwh * price) FILTER (price < 0) AS market_value_gbp,
    negative_mwh / sum(mwh) AS exposure_share
FROM valued_output
WHERE price IS NOT NULL
GROUP BY lead_party_name
HAVING negative_periods > 0
