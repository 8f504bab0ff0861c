SELECT DISTINCT status_id, arrived_at, created_at, author_id, text
FROM deliveries AS own
WHERE NOT EXISTS (
    SELECT 1
    FROM deliveries AS earlier
    WHERE earlier.status_id = own.status_id
        AND earlier.arrived_at < own.arrived_at
        AND earlier.arrived_at >= own.arrived_at - INTERVAL 1 HOUR
)
