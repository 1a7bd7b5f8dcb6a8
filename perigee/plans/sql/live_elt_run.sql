WITH RECURSIVE good AS (
    SELECT * FROM answers WHERE status = 200 AND json_type(doc, '$.near_earth_objects') <> 'NULL'
), offers AS (
    -- The good pages as the first run sees them, as a fresh chain of the second does, and as a
    -- resumed one does: from the first day until that fails, and from the second thereafter.
    SELECT 'first' AS way, false AS is_late, * FROM good WHERE run_date = DATE '2025-02-03'
    UNION ALL
    SELECT 'fresh', true, * FROM good WHERE run_date = DATE '2025-02-04'
    UNION ALL
    SELECT 'resumed', run_date = DATE '2025-02-04', * FROM good
), marked_offers AS (
    SELECT *, bool_and(is_late) OVER (PARTITION BY way, url) AS only_late FROM offers
), steps AS (
    SELECT way, start_date, sector_id, url, [url] AS seen, false AS was_late,
        CAST(NULL AS VARCHAR) AS doc
    FROM first_feed_pages, (VALUES ('first'), ('fresh'), ('resumed')) AS ways (way)
    UNION ALL
    SELECT way, start_date, sector_id, if(list_contains(seen, next_url), NULL, next_url),
        list_append(seen, next_url), is_late, marked_offers.doc
    FROM steps JOIN marked_offers USING (way, url)
    WHERE is_late = (was_late OR only_late)
), windows AS (
    SELECT way, start_date, count(doc) AS pages,
        count_if(doc IS NOT NULL AND url IS NULL) = (SELECT count(*) FROM sky_sectors) AS is_whole
    FROM (
        SELECT way,
            CAST(unnest(generate_series(start_date, DATE '2025-02-04', INTERVAL 7 DAY)) AS DATE)
                AS start_date
        FROM next_window, (VALUES ('first'), ('fresh'), ('resumed')) AS ways (way)
    )
    LEFT JOIN steps USING (way, start_date)
    GROUP BY ALL
), first_run AS (
    SELECT DATE '2025-02-03' AS run_date, * FROM windows
    WHERE way = 'first' AND start_date <= DATE '2025-02-03'
    QUALIFY start_date <= coalesce(min(start_date) FILTER (NOT is_whole) OVER (), start_date)
), second_run AS (
    SELECT DATE '2025-02-04' AS run_date, windows.*
    FROM windows LEFT JOIN first_run USING (start_date)
    WHERE windows.way = CASE WHEN first_run.way IS NULL THEN 'fresh'
        WHEN NOT first_run.is_whole THEN 'resumed' END
    QUALIFY start_date <= coalesce(min(start_date) FILTER (NOT windows.is_whole) OVER (), start_date)
), tried AS (
    SELECT * FROM first_run UNION ALL SELECT * FROM second_run
), keys AS (
    SELECT DISTINCT run_date, start_date, CAST(id_text AS BIGINT) AS neo_reference_id,
        epoch_ms(CAST(epoch AS BIGINT)) AS approach_datetime
    FROM (
        SELECT run_date, start_date, json_extract_string(entry, '$.neo_reference_id') AS id_text,
            unnest(json_extract_string(entry, '$.close_approach_data[*].epoch_date_close_approach'))
                AS epoch
        FROM (
            SELECT run_date, start_date,
                unnest(json_extract(doc, '$.near_earth_objects.*[*]')
                    || json_extract(doc, '$.near_earth_objects[*]')) AS entry
            FROM tried JOIN steps USING (way, start_date)
            WHERE is_whole
        )
    )
    WHERE regexp_full_match(id_text, ' *[0-9]{1,18} *') AND epoch IS NOT NULL
), described AS (
    SELECT DISTINCT start_date, neo_reference_id
    FROM (
        SELECT start_date, json_extract_string(doc, '$.neo_reference_id') AS id_text,
            TRY_CAST(id_text AS BIGINT) AS neo_reference_id
        FROM keys JOIN answers ON keys.run_date = answers.run_date
            AND url = 'https://api.skyfeed.invalid/v1/neo/' || keys.neo_reference_id
        WHERE status = 200 AND json_type(doc, '$.close_approach_data') <> 'NULL'
            AND regexp_full_match(id_text, ' *[0-9]{1,18} *')
    )
    SEMI JOIN keys USING (start_date, neo_reference_id)
), new_keys AS (
    SELECT neo_reference_id, approach_datetime, min(start_date) AS start_date
    FROM keys ANTI JOIN stored_approaches USING (neo_reference_id, approach_datetime)
    GROUP BY ALL
), in_gold AS (
    SELECT * FROM new_keys
    WHERE neo_reference_id IN (SELECT neo_reference_id FROM stored_asteroids)
        OR start_date >= (
            SELECT min(start_date) FROM described
            WHERE described.neo_reference_id = new_keys.neo_reference_id)
    QUALIFY start_date
        = min(start_date) OVER (PARTITION BY neo_reference_id, CAST(approach_datetime AS DATE))
)
SELECT run_date, start_date, start_date + 7 AS end_date,
    if(is_whole, 'completed', 'failed') AS status, pages,
    coalesce(if(is_whole, inserted, 0), 0) AS inserted,
    coalesce(if(is_whole, upserted, 0), 0) AS upserted,
    coalesce(if(is_whole, gold_rows, 0), 0) AS gold_rows
FROM tried
LEFT JOIN (SELECT start_date, count(*) AS inserted FROM new_keys GROUP BY ALL) USING (start_date)
LEFT JOIN (SELECT start_date, count(*) AS upserted FROM described GROUP BY ALL) USING (start_date)
LEFT JOIN (SELECT start_date, count(*) AS gold_rows FROM in_gold GROUP BY ALL) USING (start_date)
