-- What pulls of each age added or revised.
SELECT
    lag_days,
    count(DISTINCT (settlement_date, ingested_at)) AS pulls,
    count(*) AS readings,
    count(*) FILTER (previous_at IS NULL) AS new_readings,
    count(*) FILTER (is_revision) AS revised_readings,
    round(sum(if(is_revision, abs(greatest(mwh, 0) - greatest(previous_mwh, 0)), 0)), 3)
        AS revised_mwh,
    (new_readings + revised_readings) / count(*) AS news_share
FROM pull_values
GROUP BY lag_days
