WITH windowed AS (
    SELECT
        uses.*,
        make_timestamp((epoch_us(created_at) // 900_000_000 + step) * 900_000_000) AS window_end
    FROM uses, generate_series(1, 4) AS steps (step)
    WHERE lang = 'en' AND emoji > 0
)

SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY sum(emoji) DESC, hashtag)::INT AS place,
    hashtag,
    sum(emoji)::BIGINT AS smiles
FROM windowed
WHERE arrived_at < window_end + INTERVAL 600 SECONDS
GROUP BY window_end, hashtag
QUALIFY place <= 10
