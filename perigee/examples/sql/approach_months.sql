SELECT neo_reference_id, approach_datetime, year, month
FROM stored JOIN calendar USING (approach_date)
