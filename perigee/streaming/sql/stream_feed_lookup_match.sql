SELECT *, (epoch_us(described_at) - epoch_us(announced_at)) // 1000 AS wait_ms
FROM (SELECT extraction_date, neo_reference_id, min(fetched_at) AS announced_at FROM fed GROUP BY ALL)
JOIN (
    SELECT extraction_date, neo_reference_id, min(fetched_at) AS described_at FROM looked_up GROUP BY ALL
) USING (extraction_date, neo_reference_id)
