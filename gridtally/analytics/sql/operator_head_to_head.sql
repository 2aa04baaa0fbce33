-- The ten largest named operators, pair by pair.
WITH leaders AS (
    SELECT lead_party_name
    FROM generation
    WHERE lead_party_name IS NOT NULL
    GROUP BY lead_party_name
    ORDER BY round(sum(quantity_mwh), 3) DESC, lead_party_name
    LIMIT 10
), seats AS (
    SELECT *, unnest((SELECT list(lead_party_name) FROM leaders)) AS lead_party_name
    FROM (SELECT DISTINCT settlement_date, settlement_period FROM generation)
), series AS (
    SELECT seats.*, coalesce(round(mwh, 3), 0) AS output
    FROM seats
    LEFT JOIN valued_output USING (settlement_date, settlement_period, lead_party_name)
)
SELECT
    a.lead_party_name AS operator_a,
    b.lead_party_name AS operator_b,
    count(*) FILTER (a.output > 0 AND b.output > 0) AS periods_both,
    count(*) FILTER (a.output > b.output) AS periods_a_ahead,
    count(*) FILTER (b.output > a.output) AS periods_b_ahead,
    if(count(DISTINCT a.output) > 1 AND count(DISTINCT b.output) > 1,
        corr(a.output, b.output), NULL) AS correlation
FROM series AS a
JOIN series AS b USING (settlement_date, settlement_period)
WHERE a.lead_party_name < b.lead_party_name
GROUP BY 1, 2
