WITH batches AS (
    SELECT
        trigger_seconds,
        time_bucket(to_seconds(trigger_seconds), arrived_at) + to_seconds(trigger_seconds)
            AS batch_end,
        count(*) AS size
    FROM deliveries, unnest([10, 60, 150, 200, 600, 3600]) AS candidates (trigger_seconds)
    GROUP BY ALL
)
SELECT
    trigger_seconds,
    count(*) AS batches,
    date_diff('second', min(batch_end), max(batch_end)) // trigger_seconds + 1 - count(*)
        AS empty_batches,
    avg(size) AS mean_rows,
    max(size) AS peak_rows,
    first(batch_end ORDER BY size DESC, batch_end) AS peak_batch_end
FROM batches
GROUP BY trigger_seconds
