SELECT neo_reference_id, relative_velocity, miss_distance, approach_datetime, year, month, week,
    extraction_date
FROM first_fed JOIN calendar USING (approach_date)
