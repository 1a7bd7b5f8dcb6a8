SELECT neo_reference_id, name, catalog_url, is_potentially_hazardous_asteroid, absolute_magnitude_h,
    kilometers_min, kilometers_max, meters_min, meters_max, approaches_to_earth
FROM named_lookups
QUALIFY row_number() OVER (PARTITION BY neo_reference_id ORDER BY arrival DESC) = 1
