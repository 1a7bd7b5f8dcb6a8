SELECT neo_reference_id, name, catalog_url, is_potentially_hazardous_asteroid, absolute_magnitude_h,
    estimated_diameter_min, estimated_diameter_max, approaches_to_earth
FROM descriptions
WHERE origin IN ('stored', 'record')
QUALIFY row_number() OVER (PARTITION BY neo_reference_id ORDER BY arrival DESC) = 1
