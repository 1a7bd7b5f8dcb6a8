WITH tokens AS (
    SELECT
        doc_id,
        is_training,
        unnest(list_append(
            regexp_extract_all(
                translate(
                    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+'),
            ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE is_training GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT
    doc_id,
    count(uses) AS n_known,
    train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
