WITH RECURSIVE clipped AS (
    SELECT year, month, count(*) AS total, 0 AS rounds, list(relative_velocity) AS remaining
    FROM stored JOIN calendar USING (approach_date)
    WHERE relative_velocity IS NOT NULL
    GROUP BY year, month
    UNION ALL
    SELECT year, month, total, rounds + 1, inliers
    FROM (
        -- The slack keeps a value that lies exactly on the limit, whatever the rounding.
        SELECT *, list_filter(remaining, lambda v: abs(v - mean) <= 3 * stddev * (1 + 1e-12)) AS inliers
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS stddev FROM clipped)
        WHERE stddev > 0
    )
    WHERE len(inliers) < len(remaining)
)
SELECT year, month, len(remaining) AS kept, total - len(remaining) AS discarded, rounds,
    list_avg(remaining) AS mean_velocity, list_stddev_pop(remaining) AS stddev_velocity
FROM clipped
QUALIFY rounds = max(rounds) OVER (PARTITION BY year, month)
