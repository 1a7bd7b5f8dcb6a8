SELECT *, count(*) OVER everyone - count(*) OVER own AS others_nearby
FROM (SELECT DISTINCT neo_reference_id, approach_datetime FROM stored)
WINDOW everyone AS (
    ORDER BY approach_datetime
    RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
), own AS (
    PARTITION BY neo_reference_id ORDER BY approach_datetime
    RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
)
