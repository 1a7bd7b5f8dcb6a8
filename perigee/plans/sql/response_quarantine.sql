SELECT source, response_id, extraction_date, status, reason,
    regexp_replace(request_url, 'api_key=[^&]*', 'api_key=***', 'g') AS safe_url
FROM (
    SELECT 'feed' AS source, * FROM feed_documents
    UNION ALL BY NAME
    SELECT 'lookup' AS source, * FROM lookup_documents
)
WHERE reason IS NOT NULL
