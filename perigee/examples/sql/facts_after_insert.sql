SELECT * FROM stored_approaches
UNION ALL
SELECT neo_reference_id, relative_velocity, miss_distance, approach_datetime, extraction_date
FROM incoming ANTI JOIN stored USING (neo_reference_id, approach_datetime)
