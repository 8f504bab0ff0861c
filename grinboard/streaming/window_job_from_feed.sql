WITH listed AS (
    SELECT *, unnest(hashtags) AS hashtag, len(regexp_extract_all(text, '[😀😅😆😇😎🙂🛁]')) AS emoji
    FROM feed_fields
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND lang = 'en' AND contains(text, '#')
),

firsts AS (
    SELECT
        make_timestamp((epoch_us(received_at) // 600_000_000 + step) * 600_000_000) AS window_end,
        strftime(created_at, '%Y-%m-%d %H') || ', ' || hashtag AS hour_hashtag,
        first(emoji ORDER BY received_at, id, emoji) AS count_smiles
    FROM listed, generate_series(1, 6) AS steps (step)
    WHERE emoji > 0 AND hashtag IS NOT NULL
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
QUALIFY place <= 10
