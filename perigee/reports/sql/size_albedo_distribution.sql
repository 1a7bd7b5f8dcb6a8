SELECT
    CASE
        WHEN coalesce(estimated_diameter_avg, 0) <= 0 THEN 'unknown'
        WHEN estimated_diameter_avg < 0.14 THEN 'small'
        WHEN estimated_diameter_avg < 1 THEN 'medium'
        ELSE 'large'
    END AS size_class,
    CASE
        WHEN albedo IS NULL THEN 'unknown'
        WHEN albedo < 0.1 THEN 'dark'
        WHEN albedo < 0.3 THEN 'moderate'
        WHEN albedo <= 1 THEN 'bright'
        ELSE 'impossible'
    END AS albedo_class,
    count(*) AS asteroids, count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS hazardous,
    CAST(coalesce(sum(held), 0) AS BIGINT) AS approaches, avg(albedo) AS mean_albedo
FROM stored_descriptions
LEFT JOIN (SELECT neo_reference_id, count(*) AS held FROM stored GROUP BY ALL) USING (neo_reference_id)
GROUP BY 1, 2
