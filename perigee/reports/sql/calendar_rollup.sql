SELECT CAST(coalesce(year, 0) AS SMALLINT) AS year, CAST(coalesce(month, 0) AS TINYINT) AS month,
    CAST(coalesce(week, 0) AS TINYINT) AS week, count(*) AS approaches,
    count(DISTINCT neo_reference_id) AS asteroids, count(DISTINCT extraction_date) AS batches,
    min(miss_distance) AS closest_distance, max(relative_velocity) AS top_velocity
FROM stored JOIN calendar USING (approach_date)
GROUP BY ROLLUP (calendar.year, calendar.month, calendar.week)
