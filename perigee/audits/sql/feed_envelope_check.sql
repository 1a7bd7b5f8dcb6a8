WITH held AS (
    SELECT response_id, count(*) AS entries, CAST(sum(len(approaches)) AS BIGINT) AS approaches
    FROM feed_entries
    GROUP BY ALL
), usable AS (
    SELECT delivery_id AS response_id, count(*) AS usable,
        count(*) FILTER (WHERE approach_date NOT BETWEEN extraction_date AND extraction_date + 7)
            AS outside_window,
        count(*) FILTER (WHERE close_approach_date IS DISTINCT FROM strftime(approach_date, '%Y-%m-%d'))
            AS date_mismatches
    FROM fed
    GROUP BY ALL
)
SELECT response_id, CAST(json_extract_string(doc, '$.element_count') AS BIGINT) AS declared_count,
    coalesce(held.entries, 0) AS entries,
    declared_count IS NOT DISTINCT FROM coalesce(held.entries, 0) AS count_matches,
    coalesce(held.approaches, 0) AS approaches,
    coalesce(held.approaches, 0) - coalesce(usable.usable, 0) AS unusable,
    coalesce(outside_window, 0) AS outside_window, coalesce(date_mismatches, 0) AS date_mismatches
FROM feed_documents LEFT JOIN held USING (response_id) LEFT JOIN usable USING (response_id)
WHERE reason IS NULL
