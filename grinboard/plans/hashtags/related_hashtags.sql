WITH smiling AS (
    SELECT status_id, hashtag, count(*) OVER (PARTITION BY hashtag) AS usage
    FROM uses
    WHERE smiles > 0
)

SELECT
    own.hashtag,
    row_number() OVER (
        PARTITION BY own.hashtag ORDER BY count(*) DESC, other.hashtag
    )::INT AS place,
    other.hashtag AS partner,
    count(*) AS together,
    count(*) * (SELECT count(DISTINCT status_id) FROM smiling) / (own.usage * other.usage) AS lift
FROM smiling AS own
JOIN smiling AS other ON own.status_id = other.status_id AND own.hashtag <> other.hashtag
GROUP BY own.hashtag, own.usage, other.hashtag, other.usage
HAVING count(*) >= 2
QUALIFY place <= 5
