SELECT * EXCLUDE (origin, described_on, arrival, estimated_diameter_avg, albedo)
FROM descriptions
WHERE origin = 'lookup'
    AND arrival IN (SELECT max(arrival) FROM named_lookups GROUP BY neo_reference_id)
