SELECT a.record_id, a.neo_reference_id, approach_datetime, d.extraction_date AS described_on, name,
    absolute_magnitude_h, is_potentially_hazardous_asteroid
FROM incoming AS a
LEFT JOIN recorded AS d
    ON d.neo_reference_id = a.neo_reference_id AND d.extraction_date <= a.extraction_date
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY d.arrival DESC) = 1
