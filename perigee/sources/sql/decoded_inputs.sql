-- Responses and records, decoded and typed. `arrival` numbers rows in the order they came.
feed_documents AS (
    SELECT *,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN coalesce(json_type(doc, '$.near_earth_objects'), 'NULL') = 'NULL' THEN 'missing_field'
        END AS reason
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body END END AS doc
        FROM feed_responses
    )
),
feed_lists AS (
    SELECT response_id, extraction_date, fetched_at,
        unnest(dates) AS feed_date, unnest(lists) AS list, generate_subscripts(lists, 1) AS list_place
    FROM (
        SELECT *,
            json_type(doc, '$.near_earth_objects') = 'ARRAY' AS plain,
            if(plain, [NULL], json_keys(doc, '$.near_earth_objects')) AS dates,
            if(plain, [json_extract(doc, '$.near_earth_objects')],
                json_extract(doc, '$.near_earth_objects.*')) AS lists
        FROM feed_documents
        WHERE reason IS NULL
    )
),
feed_entries AS (
    SELECT response_id, extraction_date, fetched_at, feed_date,
        CAST(row_number() OVER (PARTITION BY response_id ORDER BY list_place, place) - 1 AS INTEGER)
            AS entry_position,
        json_extract_string(entry, '$.neo_reference_id') AS id_text,
        CASE WHEN regexp_full_match(id_text, ' *[0-9]{1,18} *') THEN CAST(id_text AS BIGINT) END
            AS neo_reference_id,
        json_extract_string(entry, '$.name') AS name,
        coalesce(json_extract(entry, '$.close_approach_data[*]'), []) AS approaches
    FROM (
        SELECT * EXCLUDE (list), unnest(json_extract(list, '$[*]')) AS entry,
            generate_subscripts(json_extract(list, '$[*]'), 1) AS place
        FROM feed_lists
    )
),
raw_approaches AS (
    SELECT 'feed' AS origin, response_id AS delivery_id, extraction_date, fetched_at, id_text,
        json_extract_string(approach, '$.close_approach_date') AS close_approach_date,
        CAST(json_extract_string(approach, '$.epoch_date_close_approach') AS BIGINT) AS epoch,
        json_extract_string(approach, '$.relative_velocity.kilometers_per_second')
            AS kilometers_per_second,
        json_extract_string(approach, '$.relative_velocity.kilometers_per_hour') AS kilometers_per_hour,
        json_extract_string(approach, '$.miss_distance.lunar') AS lunar,
        json_extract_string(approach, '$.miss_distance.kilometers') AS kilometers,
        json_extract_string(approach, '$.orbiting_body') AS orbiting_body,
        row_number() OVER (ORDER BY extraction_date, response_id, entry_position, place) AS arrival
    FROM (
        SELECT *, unnest(approaches) AS approach, generate_subscripts(approaches, 1) AS place
        FROM feed_entries
    )
    UNION ALL
    SELECT 'record', record_id, extraction_date, NULL, neo_reference_id, close_approach_date,
        epoch_date_close_approach, relative_velocity.kilometers_per_second,
        relative_velocity.kilometers_per_hour, miss_distance.lunar, miss_distance.kilometers,
        orbiting_body, dense_rank() OVER (ORDER BY extraction_date, record_id)
    FROM approach_records
),
typed_approaches AS (
    SELECT * EXCLUDE (number),
        CASE WHEN regexp_full_match(id_text, ' *[0-9]{1,18} *') THEN CAST(id_text AS BIGINT) END
            AS neo_reference_id,
        epoch_ms(epoch) AS approach_datetime,
        CASE WHEN regexp_full_match(kilometers_per_hour, number)
            AND isfinite(TRY_CAST(kilometers_per_hour AS DOUBLE))
            THEN TRY_CAST(kilometers_per_hour AS DOUBLE) END AS relative_velocity,
        CASE WHEN regexp_full_match(kilometers, number) AND isfinite(TRY_CAST(kilometers AS DOUBLE))
            THEN TRY_CAST(kilometers AS DOUBLE) END AS miss_distance
    FROM (SELECT *, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *' AS number FROM raw_approaches)
),
usable_approaches AS (
    SELECT *, CAST(approach_datetime AS DATE) AS approach_date
    FROM typed_approaches
    WHERE neo_reference_id IS NOT NULL AND epoch IS NOT NULL
),
fed AS (SELECT * FROM usable_approaches WHERE origin = 'feed'),
incoming AS (SELECT *, delivery_id AS record_id FROM usable_approaches WHERE origin = 'record'),
lookup_documents AS (
    SELECT *,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN coalesce(json_type(doc, '$.close_approach_data'), 'NULL') = 'NULL'
                OR NOT regexp_full_match(
                    coalesce(json_extract_string(doc, '$.neo_reference_id'), ''), ' *[0-9]{1,18} *')
                THEN 'missing_field'
        END AS reason
    FROM (
        SELECT DISTINCT *,
            CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body END END AS doc
        FROM lookup_responses
    )
),
looked_up AS (
    SELECT response_id, extraction_date, fetched_at, doc,
        TRY_CAST(json_extract_string(doc, '$.neo_reference_id') AS BIGINT) AS neo_reference_id,
        json_extract_string(doc, '$.name') AS name,
        json_extract_string(doc, '$.catalog_url') AS catalog_url,
        CAST(json_extract_string(doc, '$.is_potentially_hazardous_asteroid') AS BOOLEAN)
            AS is_potentially_hazardous_asteroid,
        CAST(json_extract_string(doc, '$.absolute_magnitude_h') AS DOUBLE) AS absolute_magnitude_h,
        CAST(json_extract_string(size, '$.kilometers.estimated_diameter_min') AS DOUBLE)
            AS kilometers_min,
        CAST(json_extract_string(size, '$.kilometers.estimated_diameter_max') AS DOUBLE)
            AS kilometers_max,
        CAST(json_extract_string(size, '$.meters.estimated_diameter_min') AS DOUBLE) AS meters_min,
        CAST(json_extract_string(size, '$.meters.estimated_diameter_max') AS DOUBLE) AS meters_max,
        CAST(len(list_filter(json_extract_string(doc, '$.close_approach_data[*].orbiting_body'),
            lambda orbited: orbited = 'Earth')) AS SMALLINT) AS approaches_to_earth,
        row_number() OVER (ORDER BY extraction_date, response_id) AS arrival
    FROM (SELECT *, json_extract(doc, '$.estimated_diameter') AS size FROM lookup_documents)
    WHERE reason IS NULL
),
recorded AS (
    SELECT record_id, extraction_date, TRY_CAST(neo_reference_id AS BIGINT) AS neo_reference_id,
        name, catalog_url, is_potentially_hazardous_asteroid, absolute_magnitude_h,
        estimated_diameter.kilometers.estimated_diameter_min AS kilometers_min,
        estimated_diameter.kilometers.estimated_diameter_max AS kilometers_max,
        CAST(len(list_filter(close_approach_data, lambda entry: entry.orbiting_body = 'Earth'))
            AS SMALLINT) AS approaches_to_earth,
        close_approach_data AS history,
        dense_rank() OVER (ORDER BY extraction_date, record_id) AS arrival
    FROM asteroid_records AS raw
    WHERE regexp_full_match(raw.neo_reference_id, ' *[0-9]{1,18} *') AND close_approach_data IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id) = 1
),
last_recorded AS (
    SELECT * FROM recorded
    QUALIFY row_number() OVER (PARTITION BY neo_reference_id ORDER BY arrival DESC) = 1
),
history_entries AS (
    SELECT neo_reference_id, extraction_date, CAST(place - 1 AS INTEGER) AS entry_position,
        epoch_ms(entry.epoch_date_close_approach) AS approach_datetime,
        CAST(approach_datetime AS DATE) AS approach_date,
        entry.relative_velocity.kilometers_per_hour AS speed,
        entry.miss_distance.kilometers AS gap,
        CASE WHEN regexp_full_match(speed, number) AND isfinite(TRY_CAST(speed AS DOUBLE))
            THEN TRY_CAST(speed AS DOUBLE) END AS relative_velocity,
        CASE WHEN regexp_full_match(gap, number) AND isfinite(TRY_CAST(gap AS DOUBLE))
            THEN TRY_CAST(gap AS DOUBLE) END AS miss_distance,
        entry.orbiting_body AS orbiting_body
    FROM (
        SELECT neo_reference_id, extraction_date, unnest(history) AS entry,
            generate_subscripts(history, 1) AS place,
            ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *' AS number
        FROM last_recorded
    )
),
stored AS (SELECT *, CAST(approach_datetime AS DATE) AS approach_date FROM stored_approaches),
-- Every day an approach can fall on. A week ends on Sunday or with its month.
calendar AS (
    SELECT approach_date,
        CAST(year(approach_date) AS SMALLINT) AS year,
        CAST(month(approach_date) AS TINYINT) AS month,
        CAST(1 + date_diff('day', date_trunc('week', date_trunc('month', approach_date)),
            approach_date) // 7 AS TINYINT) AS week
    FROM (SELECT DATE '1900-01-01' + CAST(range AS INTEGER) AS approach_date FROM range(110000))
)
