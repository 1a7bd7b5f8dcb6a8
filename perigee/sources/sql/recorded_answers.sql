-- What a fetch of each recorded address gives on each of the two days.
answers AS (
    SELECT run_date, url, status,
        CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'OBJECT' THEN body END END AS doc,
        nullif(regexp_extract(link, '<([^>]*)>; rel="next"', 1), '') AS next_url
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY run_date, url, day ORDER BY exchange_id) AS attempt,
            coalesce(status = 429 OR status BETWEEN 500 AND 599, true) AS is_retried
        FROM (SELECT DISTINCT *, CAST(answered_at AS DATE) AS day FROM http_exchanges)
        JOIN (VALUES (DATE '2025-02-03'), (DATE '2025-02-04')) AS runs (run_date) ON day <= run_date
        QUALIFY day = max(day) OVER (PARTITION BY run_date, url) AND attempt <= 5
    )
    QUALIFY row_number() OVER (
        PARTITION BY run_date, url ORDER BY is_retried, if(is_retried, -attempt, attempt)) = 1
),
first_feed_pages AS (
    SELECT start_date, sector_id,
        'https://api.skyfeed.invalid/v1/feed?start_date=' || start_date || '&end_date='
            || (start_date + 7) || '&sector=' || sector_id AS url
    FROM (
        SELECT CAST(unnest(generate_series(start_date, DATE '2025-02-04', INTERVAL 7 DAY)) AS DATE)
            AS start_date
        FROM next_window
    ), sky_sectors
)
