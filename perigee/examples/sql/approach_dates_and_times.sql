SELECT neo_reference_id, approach_datetime, approach_date,
    strftime(approach_datetime, '%H:%M:%S') AS approach_time
FROM stored
