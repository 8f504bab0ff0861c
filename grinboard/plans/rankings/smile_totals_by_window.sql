WITH totals AS (
    SELECT
        make_timestamp((epoch_us(arrived_at) // 600_000_000 + step) * 600_000_000) AS window_end,
        hashtag,
        sum(emoji)::BIGINT AS smiles,
        count(*) AS statuses
    FROM uses, generate_series(1, 6) AS steps (step)
    WHERE lang = 'en' AND emoji > 0
    GROUP BY ALL
)

SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY smiles DESC, hashtag)::INT AS place,
    hashtag,
    smiles,
    statuses
FROM totals
QUALIFY place <= 10
