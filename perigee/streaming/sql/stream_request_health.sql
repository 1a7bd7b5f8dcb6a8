SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS requests,
    count(*) FILTER (WHERE status = 429) AS throttled,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN (200, 429)) AS failed,
    CAST(sum(coalesce(strlen(body), 0)) AS BIGINT) AS body_bytes
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM (SELECT DISTINCT * FROM lookup_responses))
GROUP BY ALL
