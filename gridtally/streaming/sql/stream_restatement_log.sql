-- Every change of a reading from one pull to the next.
SELECT
    settlement_date, settlement_period, bm_unit,
    ingested_at AS revised_at,
    previous_at,
    previous_mwh AS old_mwh,
    mwh AS new_mwh
FROM pull_values
WHERE is_revision
