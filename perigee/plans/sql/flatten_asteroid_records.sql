SELECT record_id, neo_reference_id, name, absolute_magnitude_h,
    estimated_diameter.kilometers.estimated_diameter_min
        AS estimated_diameter__kilometers__estimated_diameter_min,
    estimated_diameter.kilometers.estimated_diameter_max
        AS estimated_diameter__kilometers__estimated_diameter_max,
    estimated_diameter.meters.estimated_diameter_min
        AS estimated_diameter__meters__estimated_diameter_min,
    estimated_diameter.meters.estimated_diameter_max
        AS estimated_diameter__meters__estimated_diameter_max
FROM asteroid_records
