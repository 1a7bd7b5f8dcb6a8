SELECT neo_reference_id, name, catalog_url, is_potentially_hazardous_asteroid,
    absolute_magnitude_h::FLOAT AS absolute_magnitude_h,
    kilometers_min::FLOAT AS estimated_diameter_min, kilometers_max::FLOAT AS estimated_diameter_max,
    approaches_to_earth
FROM recorded JOIN (SELECT record_id FROM asteroid_records) USING (record_id)
