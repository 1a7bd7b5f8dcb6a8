SELECT neo_reference_id, relative_velocity, miss_distance, approach_datetime, year, month, week,
    extraction_date
FROM stored JOIN calendar USING (approach_date)
WHERE extraction_date = (SELECT max(extraction_date) FROM stored)
