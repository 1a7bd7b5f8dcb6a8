SELECT neo_reference_id, albedo FROM stored_descriptions
