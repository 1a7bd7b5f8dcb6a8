SELECT neo_reference_id, approach_datetime, approach_date,
    count(neo_reference_id) OVER (PARTITION BY approach_date) AS count_per_date
FROM stored
