-- How often each unit id is filled, and how often it finds the register.
WITH counts (candidate, row_count, null_rows, matched_rows) AS (
    SELECT 'bmUnit', count(*), count(*) - count(bmUnit),
        count(*) FILTER (bmUnit IN (SELECT elexonBmUnit FROM units))
    FROM readings
    UNION ALL
    SELECT 'nationalGridBmUnitId', count(*), count(*) - count(nationalGridBmUnitId),
        count(*) FILTER (nationalGridBmUnitId IN (SELECT nationalGridBmUnit FROM units))
    FROM readings
)
SELECT
    *,
    null_rows / nullif(row_count, 0) AS null_share,
    matched_rows / nullif(row_count - null_rows, 0) AS match_share,
    matched_rows / nullif(row_count, 0) AS coverage
FROM counts
