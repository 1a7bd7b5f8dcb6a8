SELECT neo_reference_id,
    CASE WHEN is_new THEN 'inserted' WHEN changed <> '' THEN 'updated' ELSE 'unchanged' END AS action,
    CASE WHEN action = 'updated' THEN changed END AS changed_columns, old_magnitude, new_magnitude
FROM (
    SELECT neo_reference_id, a.origin IS NULL AS is_new,
        a.absolute_magnitude_h AS old_magnitude, b.absolute_magnitude_h AS new_magnitude,
        concat_ws(',',
            if(a.name IS DISTINCT FROM b.name, 'name', NULL),
            if(a.catalog_url IS DISTINCT FROM b.catalog_url, 'catalog_url', NULL),
            if(a.is_potentially_hazardous_asteroid IS DISTINCT FROM b.is_potentially_hazardous_asteroid,
                'is_potentially_hazardous_asteroid', NULL),
            if(a.absolute_magnitude_h IS DISTINCT FROM b.absolute_magnitude_h,
                'absolute_magnitude_h', NULL),
            if(a.estimated_diameter_min IS DISTINCT FROM b.estimated_diameter_min,
                'estimated_diameter_min', NULL),
            if(a.estimated_diameter_max IS DISTINCT FROM b.estimated_diameter_max,
                'estimated_diameter_max', NULL),
            if(a.approaches_to_earth <> b.approaches_to_earth, 'approaches_to_earth', NULL)
        ) AS changed
    FROM recorded_descriptions AS b LEFT JOIN stored_descriptions AS a USING (neo_reference_id)
)
