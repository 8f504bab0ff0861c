WITH firsts AS (
    SELECT
        make_timestamp((epoch_us(arrived_at) // 10_000_000 + step) * 10_000_000) AS window_end,
        hour_hashtag,
        first(emoji ORDER BY arrived_at, status_id) AS count_smiles
    FROM keyed_mentions, generate_series(1, 60) AS steps (step)
    WHERE contains(text, '#')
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
