-- Daily generation per name, by the holder on the day and by today's holder.
WITH unit_days AS (
    SELECT settlement_date, bm_unit, lead_party_name AS holder, sum(quantity_mwh) AS mwh
    FROM generation
    GROUP BY ALL
), owned AS (
    SELECT unit_days.*, lead_party_name AS owner
    FROM unit_days
    JOIN units_per_pull ON bm_unit = elexon_bm_unit
    QUALIFY row_number() OVER (
        PARTITION BY settlement_date, bm_unit
        ORDER BY
            if(timezone('UTC', ingested_at)::DATE <= settlement_date, ingested_at, NULL)
                DESC NULLS LAST,
            ingested_at
    ) = 1
), credits (settlement_date, lead_party_name, as_owned, as_current) AS (
    SELECT settlement_date, owner, mwh, 0 FROM owned
    UNION ALL SELECT settlement_date, holder, 0, mwh FROM owned
)
SELECT
    settlement_date, lead_party_name,
    sum(as_owned) AS as_owned_mwh,
    sum(as_current) AS as_current_mwh
FROM credits
GROUP BY ALL
