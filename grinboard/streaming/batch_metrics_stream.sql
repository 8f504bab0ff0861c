WITH fates AS (
    SELECT
        make_timestamp((epoch_us(arrived_at) // 200_000_000 + 1) * 200_000_000) AS batch_end,
        CASE
            WHEN text IS NULL OR NOT (contains(text, '#') OR smiles > 0) THEN 'untracked'
            WHEN smiles = 0 THEN 'no_smile'
            WHEN created_at < batch_end - INTERVAL 1 HOUR THEN 'late'
            WHEN coalesce(len(hashtags), 0) = 0 THEN 'no_hashtags'
            ELSE 'kept'
        END AS fate
    FROM deliveries
)

SELECT
    batch_end,
    count(*) AS received,
    count(*) FILTER (fate = 'untracked') AS untracked,
    count(*) FILTER (fate = 'no_smile') AS no_smile,
    count(*) FILTER (fate = 'late') AS late,
    count(*) FILTER (fate = 'no_hashtags') AS no_hashtags,
    count(*) FILTER (fate = 'kept') AS kept,
    coalesce(
        date_diff('second', lag(batch_end) OVER (ORDER BY batch_end), batch_end) // 200 - 1, 0
    ) AS empty_before
FROM fates
GROUP BY batch_end
