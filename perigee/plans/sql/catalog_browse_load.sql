WITH RECURSIVE good AS (
    SELECT * FROM answers
    WHERE run_date = DATE '2025-02-03' AND status = 200 AND json_type(doc, '$.objects') <> 'NULL'
), pages AS (
    SELECT sector_id, 'https://api.skyfeed.invalid/v1/neo/browse?size=20&sector=' || sector_id AS url,
        [url] AS seen
    FROM sky_sectors
    UNION ALL
    SELECT sector_id, next_url, list_append(seen, next_url)
    FROM pages JOIN good USING (url)
    WHERE NOT list_contains(seen, next_url)
), listed AS (
    SELECT TRY_CAST(json_extract_string(entry, '$.neo_reference_id') AS BIGINT) AS neo_reference_id,
        json_extract_string(entry, '$.name') AS name,
        json_extract_string(entry, '$.catalog_url') AS catalog_url,
        CAST(json_extract_string(entry, '$.is_potentially_hazardous_asteroid') AS BOOLEAN)
            AS is_potentially_hazardous_asteroid,
        json_extract_string(entry, '$.absolute_magnitude_h')::DOUBLE::FLOAT AS absolute_magnitude_h,
        json_extract_string(entry, '$.estimated_diameter.kilometers.estimated_diameter_min')
            ::DOUBLE::FLOAT AS estimated_diameter_min,
        json_extract_string(entry, '$.estimated_diameter.kilometers.estimated_diameter_max')
            ::DOUBLE::FLOAT AS estimated_diameter_max,
        CAST(len(list_filter(json_extract_string(entry, '$.close_approach_data[*].orbiting_body'),
            lambda orbited: orbited = 'Earth')) AS SMALLINT) AS approaches_to_earth
    FROM (
        SELECT sector_id, len(seen) AS page, unnest(json_extract(doc, '$.objects[*]')) AS entry,
            generate_subscripts(json_extract(doc, '$.objects[*]'), 1) AS place
        FROM pages JOIN good USING (url)
    )
    WHERE json_type(entry, '$.close_approach_data') <> 'NULL'
        AND regexp_full_match(json_extract_string(entry, '$.neo_reference_id'), ' *[0-9]{1,18} *')
    QUALIFY row_number() OVER (
        PARTITION BY neo_reference_id ORDER BY sector_id DESC, page DESC, place DESC) = 1
)
SELECT * FROM listed
UNION ALL
SELECT * FROM stored_asteroids ANTI JOIN listed USING (neo_reference_id)
