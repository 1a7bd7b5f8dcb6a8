WITH RECURSIVE loadable AS (
    SELECT DISTINCT extraction_date FROM feed_documents WHERE reason IS NULL
), tried AS (
    SELECT start_date AS extraction_date FROM next_window
    UNION ALL
    SELECT extraction_date + 7 FROM tried JOIN loadable USING (extraction_date)
), fetched AS (
    SELECT * FROM fed SEMI JOIN tried USING (extraction_date)
), inserted AS (
    SELECT min(extraction_date) AS extraction_date
    FROM fetched ANTI JOIN stored USING (neo_reference_id, approach_datetime)
    GROUP BY neo_reference_id, approach_datetime
), upserted AS (
    SELECT DISTINCT extraction_date, neo_reference_id
    FROM named_lookups SEMI JOIN tried USING (extraction_date)
), added AS (
    SELECT min(extraction_date) AS extraction_date
    FROM upserted ANTI JOIN stored_asteroids USING (neo_reference_id)
    GROUP BY neo_reference_id
)
SELECT t.extraction_date AS start_date, t.extraction_date + 7 AS end_date,
    if(t.extraction_date IN (SELECT extraction_date FROM loadable), 'completed', 'failed') AS status,
    (SELECT count(*) FROM fetched WHERE extraction_date = t.extraction_date) AS fetched,
    (SELECT count(*) FROM inserted WHERE extraction_date = t.extraction_date) AS inserted,
    (SELECT count(*) FROM upserted WHERE extraction_date = t.extraction_date) AS upserted,
    (SELECT count(*) FROM added WHERE extraction_date = t.extraction_date) AS new_asteroids
FROM tried AS t
