WITH records AS (
    SELECT delivery_id, extraction_date, neo_reference_id, approach_datetime, arrival,
        count(*) AS copies
    FROM typed_approaches
    WHERE origin = 'record'
    GROUP BY ALL
), judged AS (
    SELECT *, extraction_date - CAST(approach_datetime AS DATE) AS days_late,
        CASE
            WHEN neo_reference_id IS NULL OR approach_datetime IS NULL THEN 'unusable'
            WHEN extraction_date > min(extraction_date) OVER same_key THEN 'replayed'
            WHEN arrival = min(arrival) OVER same_key THEN 'fresh'
            ELSE 'repeated'
        END AS kind
    FROM records
    WINDOW same_key AS (PARTITION BY neo_reference_id, approach_datetime)
)
SELECT extraction_date, CAST(sum(copies) AS BIGINT) AS received,
    CAST(sum(copies - 1) AS BIGINT) AS redelivered,
    count(*) FILTER (WHERE kind = 'unusable') AS unusable,
    count(*) FILTER (WHERE kind = 'replayed') AS replayed,
    count(*) FILTER (WHERE kind = 'repeated') AS repeated,
    count(*) FILTER (WHERE kind = 'fresh') AS fresh,
    count(*) FILTER (WHERE kind = 'fresh' AND days_late > 0) AS late,
    CAST(max(days_late) FILTER (WHERE kind = 'fresh' AND days_late > 0) AS INTEGER) AS max_days_late
FROM judged
GROUP BY extraction_date
