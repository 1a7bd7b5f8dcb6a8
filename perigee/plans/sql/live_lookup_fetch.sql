SELECT requested_id, url || '?api_key=***' AS request_url,
    if(run_date IS NULL, 404, status) AS status,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN coalesce(json_type(doc, '$.close_approach_data'), 'NULL') = 'NULL'
            OR NOT regexp_full_match(
                coalesce(json_extract_string(doc, '$.neo_reference_id'), ''), ' *[0-9]{1,18} *')
            THEN 'missing_field'
    END AS reason
FROM (
    SELECT DISTINCT CAST(neo_reference_id AS VARCHAR) AS requested_id,
        'https://api.skyfeed.invalid/v1/neo/' || neo_reference_id AS url
    FROM typed_approaches
    WHERE origin = 'record' AND neo_reference_id IS NOT NULL
)
LEFT JOIN (SELECT * FROM answers WHERE run_date = DATE '2025-02-03') USING (url)
