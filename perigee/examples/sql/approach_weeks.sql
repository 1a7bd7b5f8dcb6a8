SELECT neo_reference_id, approach_datetime, week FROM stored JOIN calendar USING (approach_date)
