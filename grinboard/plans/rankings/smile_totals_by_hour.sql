SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY sum(smiles) DESC, hashtag)::INT AS place,
    hashtag,
    sum(smiles)::BIGINT AS smiles,
    count(*) AS texts
FROM (
    SELECT DISTINCT hour_start, hashtag, text, smiles
    FROM mentions
    WHERE smiles > 0 AND hashtag IS NOT NULL
)
GROUP BY hour_start, hashtag
QUALIFY place <= 10
