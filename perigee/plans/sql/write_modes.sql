SELECT mode, target_existed, mode = 'error' AND target_existed AS refused,
    count(extraction_date) AS row_count,
    min(extraction_date) AS first_batch, max(extraction_date) AS last_batch
FROM (VALUES
    ('overwrite', true, false, true), ('overwrite', false, false, true),
    ('append', true, true, true), ('append', false, false, true),
    ('error', true, true, false), ('error', false, false, true),
    ('ignore', true, true, false), ('ignore', false, false, true)
) AS cases (mode, target_existed, holds_old, holds_new)
LEFT JOIN stored ON if(extraction_date < DATE '2024-01-01', holds_old, holds_new)
GROUP BY mode, target_existed
