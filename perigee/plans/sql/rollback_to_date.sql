SELECT year, month, week,
    count(*) FILTER (is_kept) AS silver_kept,
    count(*) FILTER (NOT is_kept) AS silver_removed,
    count(*) FILTER (in_gold AND is_kept) AS gold_kept,
    count(*) FILTER (in_gold AND NOT is_kept) AS gold_removed,
    (SELECT least(start_date, DATE '2024-11-04') FROM next_window) AS cursor_date
FROM (
    SELECT approach_date, extraction_date < DATE '2024-11-04' AS is_kept,
        neo_reference_id IN (SELECT neo_reference_id FROM stored_asteroids)
            AND extraction_date
                = min(extraction_date) OVER (PARTITION BY neo_reference_id, approach_date) AS in_gold
    FROM stored
)
JOIN calendar USING (approach_date)
GROUP BY year, month, week
