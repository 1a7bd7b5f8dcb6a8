WITH RECURSIVE judged AS (
    SELECT *,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN coalesce(json_type(doc, '$.near_earth_objects'), 'NULL') = 'NULL' THEN 'missing_field'
        END AS reason
    FROM answers
    WHERE run_date = DATE '2025-02-03'
), pages AS (
    SELECT start_date, sector_id, url, [url] AS seen FROM first_feed_pages
    WHERE start_date <= DATE '2025-02-03'
    UNION ALL
    SELECT start_date, sector_id, next_url, list_append(seen, next_url)
    FROM pages JOIN judged USING (url)
    WHERE reason IS NULL AND NOT list_contains(seen, next_url)
)
SELECT start_date AS extraction_date, sector_id, len(seen) - 1 AS page,
    url || if(contains(url, '?'), '&', '?') || 'api_key=***' AS request_url,
    if(run_date IS NULL, 404, status) AS status,
    if(run_date IS NULL, 'bad_status', reason) AS reason
FROM pages LEFT JOIN judged USING (url)
