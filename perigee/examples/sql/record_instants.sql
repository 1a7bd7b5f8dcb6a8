SELECT record_id, epoch_date_close_approach, epoch_ms(epoch_date_close_approach) AS approach_datetime
FROM approach_records
