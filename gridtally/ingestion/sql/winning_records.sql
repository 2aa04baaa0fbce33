-- The records of the latest complete pull of each feed and date that has any.
SELECT *
FROM landed_records
WHERE pull_counts AND (feed <> 'prices' OR settlement_date = request_date)
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY feed, request_date)
