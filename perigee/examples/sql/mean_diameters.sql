SELECT neo_reference_id, estimated_diameter_avg FROM stored_descriptions
