WITH sorted AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(coalesce(payload, ''), '[[:space:]]*') THEN 'blank'
            WHEN id IS NOT NULL AND created_at IS NOT NULL THEN 'status'
            WHEN deleted_id IS NOT NULL THEN 'delete'
            WHEN withheld IS NOT NULL THEN 'limit'
            ELSE 'rejected'
        END AS kind
    FROM feed_fields
)

SELECT
    line_id,
    kind,
    CASE kind WHEN 'status' THEN id WHEN 'delete' THEN deleted_id END AS status_id,
    CASE kind WHEN 'status' THEN created_at END AS created_at,
    CASE kind WHEN 'status' THEN text END AS text,
    CASE kind WHEN 'status' THEN lang END AS lang,
    CASE kind WHEN 'status' THEN hashtags END AS hashtags,
    CASE kind WHEN 'limit' THEN withheld END AS withheld
FROM sorted
