SELECT neo_reference_id, relative_velocity, miss_distance, approach_datetime, extraction_date
FROM incoming AS src
WHERE NOT EXISTS (
    SELECT 1 FROM stored AS tgt
    WHERE tgt.neo_reference_id = src.neo_reference_id
        AND abs(epoch_ms(tgt.approach_datetime) - src.epoch) <= 600000
)
