SELECT neo_reference_id, approach_datetime, if(held.origin IS NULL, 'inserted', 'updated') AS action,
    latest.name, latest.absolute_magnitude_h, latest.estimated_diameter_avg, latest.albedo
FROM recorded_descriptions AS latest
LEFT JOIN stored_descriptions AS held USING (neo_reference_id)
JOIN stored USING (neo_reference_id)
WHERE held.origin IS NULL
    OR latest.name IS DISTINCT FROM held.name
    OR latest.absolute_magnitude_h IS DISTINCT FROM held.absolute_magnitude_h
    OR latest.estimated_diameter_min IS DISTINCT FROM held.estimated_diameter_min
    OR latest.estimated_diameter_max IS DISTINCT FROM held.estimated_diameter_max
