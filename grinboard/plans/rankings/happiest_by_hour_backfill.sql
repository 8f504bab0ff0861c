WITH pairs AS (
    SELECT DISTINCT
        strftime(created_at, '%Y-%m-%d %H:00:00') AS hour_ts,
        unnest(hashtags) AS hashtag,
        smiles AS count_smiles
    FROM deliveries
    WHERE smiles > 0
)

SELECT
    hour_ts,
    row_number() OVER (
        PARTITION BY hour_ts ORDER BY count_smiles DESC, hashtag NULLS LAST
    )::INT AS place,
    hashtag,
    count_smiles
FROM pairs
QUALIFY place <= 10
