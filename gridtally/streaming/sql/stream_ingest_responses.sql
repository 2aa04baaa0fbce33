-- Each pull of output once all its responses are ingested singly.
SELECT
    request_date, pulled_at,
    count(judged.records) AS good_responses,
    count(*) - count(judged.records) AS bad_responses,
    coalesce(sum(len(judged.records)), 0)::BIGINT AS records,
    sum(mwh) AS quantity_mwh
FROM judged_responses AS judged
LEFT JOIN (SELECT feed, response_id, sum(quantity) AS mwh FROM landed_records GROUP BY ALL)
    USING (feed, response_id)
WHERE feed = 'readings'
GROUP BY ALL
