SELECT delivery_id AS record_id, neo_reference_id, relative_velocity AS kilometers_per_hour,
    miss_distance AS kilometers
FROM typed_approaches
WHERE origin = 'record'
