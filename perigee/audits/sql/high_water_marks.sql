SELECT table_name, mark, mark + 7 AS next_end_date,
    (SELECT count(DISTINCT run_id) FROM run_log AS run
     WHERE run.table_name = marks.table_name AND start_date = mark AND status IS DISTINCT FROM 'completed'
    ) AS open_attempts,
    (SELECT count(DISTINCT response_id) FROM feed_responses WHERE extraction_date >= mark)
        AS unread_responses,
    (SELECT count(DISTINCT extraction_date) FROM feed_responses WHERE extraction_date >= mark)
        AS unread_batches
FROM (
    SELECT table_name,
        coalesce(max(end_date) FILTER (WHERE status = 'completed'), DATE '2024-12-30') AS mark
    FROM run_log
    GROUP BY ALL
) AS marks
