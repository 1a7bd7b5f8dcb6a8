SELECT neo_reference_id, approach_datetime, close_approach_date, kilometers_per_second,
    kilometers_per_hour, lunar, kilometers, orbiting_body, year, month, week, extraction_date
FROM first_fed JOIN calendar USING (approach_date)
