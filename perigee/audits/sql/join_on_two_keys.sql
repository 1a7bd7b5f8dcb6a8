SELECT record_id, neo_reference_id, approach_datetime,
    x.relative_velocity AS relative_velocity_x, x.miss_distance AS miss_distance_x,
    x.extraction_date AS extraction_date_x,
    y.relative_velocity AS relative_velocity_y, y.miss_distance AS miss_distance_y,
    y.extraction_date AS extraction_date_y
FROM incoming AS x JOIN stored AS y USING (neo_reference_id, approach_datetime)
