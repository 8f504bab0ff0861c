WITH new_boards AS (
    SELECT
        hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY sum(smiles) DESC, hashtag)::INT AS place,
        hashtag AS new_hashtag,
        sum(smiles)::BIGINT AS new_smiles
    FROM uses
    WHERE smiles > 0 AND status_id NOT IN (SELECT status_id FROM deletions)
    GROUP BY hour_start, hashtag
    QUALIFY place <= 10
)

SELECT hour_start, place, hashtag AS old_hashtag, smiles AS old_smiles, new_hashtag, new_smiles
FROM boards
FULL JOIN new_boards USING (hour_start, place)
WHERE hashtag IS DISTINCT FROM new_hashtag OR smiles IS DISTINCT FROM new_smiles
