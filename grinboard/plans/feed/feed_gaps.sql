WITH moments AS (
    SELECT receiver_id, epoch_us(received_at) AS moment, list(connection_id) AS connections
    FROM feed_lines
    GROUP BY ALL
),

gaps AS (
    SELECT
        receiver_id,
        lag(moment) OVER in_order AS since,
        moment AS until,
        NOT list_has_any(connections, lag(connections) OVER in_order) AS reconnected
    FROM moments
    WINDOW in_order AS (PARTITION BY receiver_id ORDER BY moment)
    QUALIFY until - since > 600_000_000
)

SELECT
    receiver_id,
    make_timestamp(since) AS gap_start,
    make_timestamp(until) AS gap_end,
    (until - since) / 1e6 AS gap_seconds,
    reconnected,
    (
        SELECT count(*)
        FROM feed_lines AS other
        WHERE other.receiver_id <> gaps.receiver_id
            AND epoch_us(received_at) > since AND epoch_us(received_at) < until
    ) AS other_lines
FROM gaps
