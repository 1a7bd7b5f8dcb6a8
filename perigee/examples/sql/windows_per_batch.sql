SELECT extraction_date, first_day + days_on::INTEGER AS start_date, start_date + 7 AS end_date
FROM (
    SELECT extraction_date, min(approach_date) AS first_day,
        unnest(range(0, greatest(max(approach_date) - min(approach_date), 1), 7)) AS days_on
    FROM incoming
    GROUP BY extraction_date
)
