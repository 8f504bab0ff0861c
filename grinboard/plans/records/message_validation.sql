SELECT
    message_id,
    arrived_at,
    created_ts,
    CASE
        WHEN coalesce(created_at, '') = '' THEN 'missing_time'
        WHEN created_ts IS NULL THEN 'bad_time'
        WHEN text IS NULL THEN 'missing_text'
        WHEN coalesce(list_count(hashtags), 0) = 0 THEN 'no_hashtags'
        ELSE 'ok'
    END AS verdict
FROM dated_messages
