WITH RECURSIVE nodes AS (
    SELECT response_id, extraction_date, unnest(json_keys(doc)) AS top, unnest(json_keys(doc)) AS path,
        unnest(json_extract(doc, '$.*')) AS node
    FROM looked_up
    UNION ALL
    SELECT response_id, extraction_date, top,
        path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number'
    END AS json_type,
    count(DISTINCT response_id) AS responses,
    min(extraction_date) AS first_batch, max(extraction_date) AS last_batch,
    bool_or(top IN ('neo_reference_id', 'name', 'catalog_url', 'is_potentially_hazardous_asteroid',
        'absolute_magnitude_h', 'estimated_diameter', 'close_approach_data')) AS kept
FROM nodes
WHERE coalesce(json_type(node), 'NULL') NOT IN ('OBJECT', 'ARRAY')
GROUP BY 1, 2
