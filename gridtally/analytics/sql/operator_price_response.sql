-- The least-squares line of each named operator's output on ordinary prices.
SELECT
    lead_party_name,
    count(*) AS observations,
    regr_slope(mw, price) AS slope_mw_per_gbp,
    regr_intercept(mw, price) AS intercept_mw,
    if(count(DISTINCT mw) > 1, corr(mw, price), NULL) AS correlation
FROM (SELECT *, round(2 * mwh, 3) AS mw FROM valued_output)
WHERE lead_party_name IS NOT NULL AND price BETWEEN -200 AND 500
GROUP BY lead_party_name
HAVING observations >= 48 AND count(DISTINCT price) > 1
