SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, hashtag)::INT AS place,
    hashtag,
    count(*) AS authors,
    sum(author_smiles)::BIGINT AS smiles,
    max(author_smiles)::BIGINT AS top_author_smiles
FROM (
    SELECT hour_start, hashtag, author_id, sum(smiles) AS author_smiles
    FROM uses
    WHERE smiles > 0
    GROUP BY ALL
)
GROUP BY hour_start, hashtag
QUALIFY place <= 10
