SELECT neo_reference_id, name, is_potentially_hazardous_asteroid FROM stored_asteroids
