SELECT record_id, neo_reference_id, entry.epoch_date_close_approach, entry.orbiting_body
FROM (SELECT *, unnest(close_approach_data) AS entry FROM asteroid_records)
