WITH keyed AS (
    SELECT
        time_bucket(INTERVAL 600 SECONDS, arrived_at) + to_seconds(600 * ahead) AS window_end,
        strftime(created_ts, '%Y-%m-%d %H') || ', ' || hashtag AS hour_hashtag,
        first(emoji ORDER BY arrived_at, message_id, emoji) AS count_smiles
    FROM dated_messages, unnest(hashtags) AS listed (hashtag), range(1, 7) AS slides (ahead)
    WHERE created_ts IS NOT NULL AND emoji > 0 AND hashtag IS NOT NULL
    GROUP BY window_end, hour_hashtag
)
SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY count_smiles DESC, hour_hashtag)::INT
        AS place,
    hour_hashtag,
    count_smiles,
    hour_hashtag || ', ' || count_smiles AS line
FROM keyed
QUALIFY place <= 10
