SELECT neo_reference_id, relative_velocity, miss_distance, approach_datetime, year, month, week,
    extraction_date
FROM (
    SELECT * FROM stored
    UNION ALL BY NAME
    SELECT * FROM first_incoming ANTI JOIN stored USING (neo_reference_id, approach_datetime)
) JOIN calendar USING (approach_date)
