SELECT DISTINCT
    strftime(created_ts, '%Y-%m-%d %H:00:00') AS hour_ts,
    unnest(hashtags) AS hashtag,
    smiles AS count_smiles
FROM dated_messages
WHERE smiles > 0 AND created_ts IS NOT NULL
