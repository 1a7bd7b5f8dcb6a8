SELECT extraction_date, neo_reference_id, count(*) AS records,
    count(DISTINCT (name, catalog_url, is_potentially_hazardous_asteroid, absolute_magnitude_h,
        kilometers_min, kilometers_max, approaches_to_earth)) AS variants,
    max(record_id) AS winning_record_id
FROM recorded
GROUP BY ALL
HAVING records > 1
