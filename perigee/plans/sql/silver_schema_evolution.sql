SELECT neo_reference_id, name, catalog_url, is_potentially_hazardous_asteroid,
    CAST(absolute_magnitude_h AS FLOAT) AS absolute_magnitude_h,
    CAST(kilometers_min AS FLOAT) AS estimated_diameter_min,
    CAST(kilometers_max AS FLOAT) AS estimated_diameter_max,
    approaches_to_earth,
    meters_max AS diameter_max_meters,
    CASE json_type(doc, '$.orbit.family.code')
        WHEN 'VARCHAR' THEN json_extract_string(doc, '$.orbit.family.code') END AS orbit_family,
    CASE WHEN regexp_full_match(json_extract_string(doc, '$.orbit.uncertainty'), ' *[0-9]{1,18} *')
        THEN CAST(json_extract_string(doc, '$.orbit.uncertainty') AS BIGINT) END AS orbit_uncertainty
FROM looked_up
QUALIFY row_number() OVER (PARTITION BY neo_reference_id ORDER BY arrival DESC) = 1
UNION ALL BY NAME
SELECT * FROM stored_asteroids ANTI JOIN looked_up USING (neo_reference_id)
