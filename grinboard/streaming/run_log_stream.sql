WITH batched AS (
    SELECT *, make_timestamp((epoch_us(arrived_at) // 3600_000_000 + 1) * 3600_000_000) AS due_at
    FROM deliveries
    WHERE contains(text, '#') OR contains(text, ':)')
),

ranked_hours AS (
    SELECT due_at, least(count(DISTINCT (hashtag, smiles)), 10) AS results
    FROM (SELECT *, unnest(hashtags) AS hashtag FROM batched)
    WHERE smiles > 0 AND created_at >= due_at - INTERVAL 1 HOUR
    GROUP BY due_at, hour_start
),

entries AS (
    SELECT
        'hourly' AS job, due_at, coalesce(sum(results), 0)::BIGINT AS results, 'for batch' AS tail
    FROM (SELECT DISTINCT due_at FROM batched) LEFT JOIN ranked_hours USING (due_at)
    GROUP BY due_at
    UNION ALL
    SELECT
        'window',
        make_timestamp((epoch_us(arrived_at) // 600_000_000 + step) * 600_000_000) AS due_at,
        least(count(DISTINCT hour_hashtag), 10),
        'on EN language:'
    FROM keyed_mentions, generate_series(1, 6) AS steps (step)
    WHERE contains(text, '#')
    GROUP BY due_at
)

SELECT job, due_at, results, format('Found {} happiest hashtags {}', results, tail) AS message
FROM entries
