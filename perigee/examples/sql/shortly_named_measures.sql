SELECT record_id, relative_velocity.kilometers_per_hour AS relative_velocity,
    miss_distance.kilometers AS miss_distance
FROM approach_records
