SELECT response_id, entry_position, feed_date, id_text AS neo_reference_id FROM feed_entries
