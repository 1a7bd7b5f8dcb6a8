WITH points AS (
    SELECT neo_reference_id, CAST(absolute_magnitude_h AS DOUBLE) AS h,
        CASE WHEN estimated_diameter_avg > 0 THEN estimated_diameter_avg END AS sound
    FROM stored_descriptions
), line AS (
    SELECT regr_intercept(log10(sound), h) AS a, regr_slope(log10(sound), h) AS b
    FROM points
    WHERE sound IS NOT NULL
    HAVING count(DISTINCT h) > 1
)
SELECT neo_reference_id, predicted_diameter, coalesce(sound, predicted_diameter) AS diameter,
    sound IS NULL AND predicted_diameter IS NOT NULL AS imputed
FROM (SELECT *, pow(10, (SELECT a FROM line) + (SELECT b FROM line) * h) AS predicted_diameter FROM points)
