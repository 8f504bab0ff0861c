WITH pairs AS (
    SELECT DISTINCT
        date_trunc('hour', received_at) + INTERVAL 1 HOUR AS batch_end,
        strftime(created_at, '%Y-%m-%d %H:00:00') AS hour_ts,
        unnest(hashtags) AS hashtag,
        len(string_split(text, ':)')) - 1 AS count_smiles
    FROM feed_fields
    WHERE id IS NOT NULL AND contains(text, ':)') AND created_at >= date_trunc('hour', received_at)
)

SELECT
    batch_end,
    hour_ts,
    row_number() OVER (
        PARTITION BY batch_end, hour_ts ORDER BY count_smiles DESC, hashtag NULLS LAST
    )::INT AS place,
    hashtag,
    count_smiles
FROM pairs
QUALIFY place <= 10
