WITH firsts AS (
    SELECT hour_hashtag, first(emoji ORDER BY arrived_at, status_id) AS count_smiles
    FROM keyed_mentions
    GROUP BY hour_hashtag
)

SELECT row_number() OVER (ORDER BY count_smiles DESC, hour_hashtag) AS place, *
FROM firsts
