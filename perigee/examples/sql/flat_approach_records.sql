SELECT record_id, extraction_date, neo_reference_id, close_approach_date, epoch_date_close_approach,
    relative_velocity.kilometers_per_second AS relative_velocity__kilometers_per_second,
    relative_velocity.kilometers_per_hour AS relative_velocity__kilometers_per_hour,
    miss_distance.lunar AS miss_distance__lunar,
    miss_distance.kilometers AS miss_distance__kilometers,
    orbiting_body
FROM approach_records
