SELECT neo_reference_id, entry_position, approach_datetime, year, month, week, relative_velocity,
    miss_distance, orbiting_body
FROM history_entries LEFT JOIN calendar USING (approach_date)
