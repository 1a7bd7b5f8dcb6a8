SELECT record_id, neo_reference_id, extraction_date AS delivered_on,
    DATE '2024-12-30' AS extraction_date
FROM approach_records
