SELECT neo_reference_id, approach_datetime, min(miss_distance) AS miss_distance
FROM history_entries AS entry
WHERE orbiting_body = 'Earth'
    AND approach_date >= (SELECT min(approach_date) FROM stored)
    AND approach_date <= (SELECT max(approach_date) FROM stored)
    AND NOT EXISTS (
        SELECT 1 FROM stored
        WHERE stored.neo_reference_id = entry.neo_reference_id
            AND abs(epoch_ms(stored.approach_datetime) - epoch_ms(entry.approach_datetime)) <= 600000
    )
GROUP BY ALL
