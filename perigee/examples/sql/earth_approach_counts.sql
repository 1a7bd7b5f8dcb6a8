SELECT record_id, neo_reference_id,
    len(list_filter(close_approach_data, lambda entry: entry.orbiting_body = 'Earth'))::SMALLINT
        AS approaches_to_earth
FROM asteroid_records
