WITH pairs AS (
    SELECT DISTINCT
        date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS batch_end,
        strftime(created_ts, '%Y-%m-%d %H:00:00') AS hour_ts,
        unnest(hashtags) AS hashtag,
        smiles AS count_smiles
    FROM dated_messages
    WHERE smiles > 0 AND created_ts >= date_trunc('hour', arrived_at)
)
SELECT
    batch_end,
    hour_ts,
    row_number() OVER (
        PARTITION BY batch_end, hour_ts ORDER BY count_smiles DESC, hashtag NULLS LAST
    )::INT AS place,
    hashtag,
    count_smiles,
    concat_ws(', ', hour_ts, coalesce(hashtag, 'null'), count_smiles) AS line
FROM pairs
QUALIFY place <= 10
