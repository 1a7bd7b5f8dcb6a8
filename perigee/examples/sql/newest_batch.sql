SELECT * FROM stored_approaches QUALIFY extraction_date = max(extraction_date) OVER ()
