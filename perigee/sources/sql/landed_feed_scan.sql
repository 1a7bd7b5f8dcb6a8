SELECT response_id, entry_position, extraction_date, feed_date, neo_reference_id, name,
    CAST(len(approaches) AS INTEGER) AS approach_count
FROM feed_entries
