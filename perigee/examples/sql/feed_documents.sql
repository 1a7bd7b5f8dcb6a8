SELECT response_id, landed.extraction_date AS start_date, landed.extraction_date + 7 AS end_date,
    count(entry_position)::INTEGER AS entries
FROM feed_documents AS landed LEFT JOIN feed_entries USING (response_id)
WHERE reason IS NULL
GROUP BY ALL
