WITH keys AS (
    SELECT approach_date,
        bool_or(first_fed.extraction_date IS NOT NULL) AS in_feed,
        bool_or(stored.extraction_date IS NOT NULL) AS in_store,
        bool_or(first_fed.relative_velocity IS NOT DISTINCT FROM stored.relative_velocity
            AND first_fed.miss_distance IS NOT DISTINCT FROM stored.miss_distance) AS same
    FROM first_fed FULL JOIN stored USING (neo_reference_id, approach_datetime, approach_date)
    GROUP BY neo_reference_id, approach_datetime, approach_date
)
SELECT approach_date,
    count(*) FILTER (WHERE NOT in_store) AS only_feed,
    count(*) FILTER (WHERE NOT in_feed) AS only_stored,
    count(*) FILTER (WHERE in_feed AND in_store AND same) AS agreeing,
    count(*) FILTER (WHERE in_feed AND in_store AND NOT same) AS differing
FROM keys
GROUP BY ALL
