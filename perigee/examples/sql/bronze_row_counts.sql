SELECT extraction_date, coalesce(approaches, 0) AS approaches, coalesce(asteroids, 0) AS asteroids
FROM (SELECT extraction_date, count(*) AS approaches FROM first_fed GROUP BY ALL)
FULL JOIN (
    SELECT extraction_date, count(DISTINCT neo_reference_id) AS asteroids
    FROM named_lookups
    GROUP BY ALL
) USING (extraction_date)
