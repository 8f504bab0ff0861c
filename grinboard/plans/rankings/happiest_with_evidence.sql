WITH best AS (
    SELECT * FROM uses
    WHERE smiles > 0
    QUALIFY row_number() OVER (PARTITION BY hour_start, hashtag ORDER BY smiles DESC, status_id) = 1
)

SELECT
    hour_start,
    hashtag,
    rank() OVER (PARTITION BY hour_start ORDER BY smiles DESC)::INT AS place,
    smiles,
    status_id,
    author_id,
    text
FROM best
QUALIFY place <= 10
