SELECT DISTINCT record_id, column_name, extraction_date, target_type, raw_value
FROM (
    SELECT delivery_id AS record_id, extraction_date,
        unnest(['neo_reference_id', 'relative_velocity.kilometers_per_hour', 'miss_distance.kilometers'])
            AS column_name,
        unnest(['bigint', 'double', 'double']) AS target_type,
        unnest([id_text, kilometers_per_hour, kilometers]) AS raw_value,
        unnest([neo_reference_id IS NULL, relative_velocity IS NULL, miss_distance IS NULL]) AS lost
    FROM typed_approaches
    WHERE origin = 'record'
)
WHERE lost AND raw_value IS NOT NULL
