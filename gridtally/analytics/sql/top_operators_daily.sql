-- The ten largest named operators of each date.
WITH days AS (
    SELECT
        settlement_date, lead_party_name,
        sum(quantity_mwh) AS output_mwh,
        output_mwh / sum(output_mwh) OVER (PARTITION BY settlement_date) AS market_share
    FROM generation
    GROUP BY settlement_date, lead_party_name
)
SELECT
    settlement_date,
    (row_number() OVER largest_first)::INT AS daily_rank,
    lead_party_name, output_mwh, market_share,
    sum(market_share) OVER largest_first AS cumulative_share
FROM days
WHERE lead_party_name IS NOT NULL
WINDOW largest_first AS (
    PARTITION BY settlement_date ORDER BY round(output_mwh, 3) DESC, lead_party_name
)
QUALIFY daily_rank <= 10
