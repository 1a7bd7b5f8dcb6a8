SELECT * FROM stored_asteroids
