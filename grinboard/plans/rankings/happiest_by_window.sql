WITH firsts AS (
    SELECT
        make_timestamp((epoch_us(arrived_at) // 150_000_000 + step) * 150_000_000) AS window_end,
        strftime(created_ts, '%Y-%m-%d %H') || ', ' || hashtag AS hour_hashtag,
        first(emoji ORDER BY arrived_at, message_id, emoji) AS count_smiles
    FROM dated_messages, unnest(hashtags) AS listed (hashtag), generate_series(1, 2) AS steps (step)
    WHERE created_ts IS NOT NULL AND emoji > 0 AND hashtag IS NOT NULL
    GROUP BY ALL
)

SELECT
    window_end,
    row_number() OVER (
        PARTITION BY window_end ORDER BY count_smiles DESC, hour_hashtag
    )::INT AS place,
    hour_hashtag,
    count_smiles
FROM firsts
