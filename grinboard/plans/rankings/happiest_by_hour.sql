WITH pairs AS (
    SELECT DISTINCT
        strftime(created_ts, '%Y-%m-%d %H:00:00') AS hour_ts,
        unnest(hashtags) AS hashtag,
        smiles AS count_smiles
    FROM dated_messages
    WHERE smiles > 0 AND created_ts >= TIMESTAMP '2024-03-31 09:30:00'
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
