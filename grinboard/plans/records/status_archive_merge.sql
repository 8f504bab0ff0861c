SELECT
    status_id,
    min(arrived_at) OVER same_status AS first_arrived_at,
    arrived_at AS last_arrived_at,
    count(DISTINCT arrived_at) OVER same_status AS deliveries,
    created_at,
    author_id,
    author_followers,
    text
FROM deliveries
WHERE status_id NOT IN (SELECT status_id FROM deletions)
WINDOW same_status AS (PARTITION BY status_id)
QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY arrived_at DESC) = 1
