WITH states AS (
    SELECT neo_reference_id, described_on, count(*) OVER in_batch AS lookups,
        (name, catalog_url, is_potentially_hazardous_asteroid, absolute_magnitude_h,
            estimated_diameter_min, estimated_diameter_max, approaches_to_earth) AS state
    FROM descriptions
    WHERE origin = 'lookup'
    WINDOW in_batch AS (PARTITION BY neo_reference_id, described_on)
    QUALIFY arrival = max(arrival) OVER in_batch
), compared AS (
    SELECT *, row_number() OVER in_order = 1 AS is_first,
        state IS DISTINCT FROM lag(state) OVER in_order AS differs
    FROM states
    WINDOW in_order AS (PARTITION BY neo_reference_id ORDER BY described_on)
)
SELECT described_on AS extraction_date,
    CAST(sum(lookups) AS BIGINT) AS lookups,
    CAST(sum(lookups - 1) AS BIGINT) AS superseded,
    count(*) FILTER (is_first) AS first_seen,
    count(*) FILTER (NOT is_first AND differs) AS changed,
    count(*) FILTER (NOT is_first AND NOT differs) AS unchanged
FROM compared
GROUP BY described_on
