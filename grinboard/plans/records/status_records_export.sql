SELECT
    status_id,
    text,
    hashtags,
    strftime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at,
    lang,
    arrived_at
FROM deliveries
