SELECT
    text,
    message_id,
    strftime(created_ts, '%Y-%m-%d %H') AS hour_ts,
    hashtags,
    emoji AS count_smiles
FROM dated_messages
WHERE text IS NOT NULL AND created_ts IS NOT NULL
