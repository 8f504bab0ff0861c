WITH events AS (
    SELECT received_at, 1 AS delivery, 0 AS added FROM feed_fields WHERE id IS NOT NULL
    UNION ALL
    SELECT received_at, 0, greatest(withheld - greatest(max(withheld) OVER earlier, 0), 0)
    FROM feed_fields
    WHERE id IS NULL AND withheld IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY connection_id ORDER BY received_at, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)

SELECT
    date_trunc('hour', received_at) AS hour_start,
    sum(delivery)::BIGINT AS delivered,
    sum(added)::BIGINT AS withheld,
    delivered / nullif(delivered + withheld, 0) AS coverage
FROM events
GROUP BY hour_start
