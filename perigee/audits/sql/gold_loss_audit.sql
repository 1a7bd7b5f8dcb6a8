WITH judged AS (
    SELECT *, neo_reference_id IN (SELECT neo_reference_id FROM stored_asteroids) AS known,
        extraction_date = min(extraction_date) OVER (PARTITION BY neo_reference_id, approach_date)
            AS earliest,
        count(*) OVER (PARTITION BY approach_date, extraction_date)
            < count(*) OVER (PARTITION BY approach_date) AS short
    FROM stored
)
SELECT approach_date, count(*) AS silver_rows, count(DISTINCT extraction_date) AS batches,
    count(*) FILTER (WHERE NOT known) AS no_asteroid,
    count(*) FILTER (WHERE known AND NOT earliest) AS later_batch,
    count(*) FILTER (WHERE known AND earliest) AS gold_rows,
    count(*) FILTER (WHERE known AND earliest AND short) AS undercounted
FROM judged
GROUP BY ALL
