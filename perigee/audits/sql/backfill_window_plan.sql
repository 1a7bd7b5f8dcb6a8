WITH windows AS (
    SELECT first_day,
        first_day + CAST(unnest(range(0, greatest(last_day - first_day, 1), 7)) AS INTEGER) AS start_date
    FROM (SELECT min(approach_date) AS first_day, max(approach_date) AS last_day FROM stored)
    WHERE first_day IS NOT NULL
)
SELECT start_date, start_date + 7 AS end_date, count(approach_date) AS approaches,
    count(*) FILTER (WHERE approach_date = start_date AND start_date > first_day) AS overlap,
    count(DISTINCT neo_reference_id) AS lookups
FROM windows LEFT JOIN stored ON approach_date BETWEEN start_date AND start_date + 7
GROUP BY start_date
