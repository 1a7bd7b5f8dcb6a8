SELECT extraction_date, coalesce(reason, 'accepted') AS outcome, count(*) AS responses
FROM lookup_documents
GROUP BY ALL
