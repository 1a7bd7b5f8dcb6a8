WITH facts AS (
    SELECT *,
        min(extraction_date) FILTER (WHERE known_since <= extraction_date)
            OVER (PARTITION BY neo_reference_id, approach_date) AS first_joinable
    FROM first_fed
    LEFT JOIN (
        SELECT neo_reference_id, min(extraction_date) AS known_since FROM named_lookups GROUP BY ALL
    ) USING (neo_reference_id)
)
SELECT neo_reference_id, approach_date,
    min(extraction_date) AS first_batch, max(extraction_date) AS last_batch,
    count(*) AS bronze_rows, count(*) AS silver_rows,
    count(*) FILTER (WHERE extraction_date = first_joinable) AS gold_rows
FROM facts
GROUP BY ALL
