WITH uncovered AS (
    SELECT approach_date, count(neo_reference_id) AS held
    FROM calendar LEFT JOIN stored USING (approach_date)
    WHERE approach_date
            BETWEEN (SELECT min(approach_date) FROM stored) AND (SELECT max(approach_date) FROM stored)
        AND NOT EXISTS (SELECT 1 FROM completed_runs WHERE approach_date BETWEEN start_date AND end_date)
    GROUP BY ALL
), marked AS (
    SELECT *, lag(approach_date) OVER (ORDER BY approach_date) IS DISTINCT FROM approach_date - 1 AS opens
    FROM uncovered
)
SELECT gap_start, max(approach_date) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days,
    CAST(sum(held) AS BIGINT) AS stored_rows,
    CAST(count(*) FILTER (WHERE held = 0) AS INTEGER) AS empty_days
FROM (
    SELECT *, max(approach_date) FILTER (WHERE opens) OVER (ORDER BY approach_date) AS gap_start
    FROM marked
)
GROUP BY gap_start
