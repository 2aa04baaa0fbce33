-- Names grouped by everything that shared party ids reach.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT leadPartyName AS name, leadPartyId AS id
    FROM units
    WHERE leadPartyName IS NOT NULL
), reach (lead_party_name, name) AS (
    SELECT name, name FROM pairs
    UNION
    SELECT lead_party_name, far.name
    FROM reach
    JOIN pairs AS near USING (name)
    JOIN pairs AS far ON near.id = far.id
)
SELECT
    lead_party_name,
    min(name) AS group_name,
    count(DISTINCT name) AS name_count,
    count(DISTINCT id) AS id_count
FROM reach
JOIN pairs USING (name)
GROUP BY ALL
