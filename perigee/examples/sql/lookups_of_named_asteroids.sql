SELECT neo_reference_id, extraction_date, response_id, name, absolute_magnitude_h
FROM named_lookups
QUALIFY arrival = max(arrival) OVER (PARTITION BY neo_reference_id, extraction_date)
