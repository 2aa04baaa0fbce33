-- The outcome of every landed response.
SELECT feed, response_id, outcome, len(records) AS record_count FROM judged_responses
