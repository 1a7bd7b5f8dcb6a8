SELECT response_id, extraction_date, status
FROM feed_responses
WHERE extraction_date >= (SELECT start_date FROM next_window)
