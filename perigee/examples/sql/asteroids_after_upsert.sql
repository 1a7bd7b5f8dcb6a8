SELECT * FROM stored_asteroids ANTI JOIN recorded USING (neo_reference_id)
UNION ALL
SELECT * EXCLUDE (origin, described_on, arrival, estimated_diameter_avg, albedo)
FROM recorded_descriptions
