WITH reposters AS (
    SELECT
        repost_of_id AS original_id,
        count(*) AS own_reposts,
        sum(smiles) AS own_smiles,
        max(author_followers) AS followers
    FROM counted
    WHERE repost_of_id IS NOT NULL
    GROUP BY repost_of_id, author_id
)

SELECT
    original_id,
    author_id AS original_author_id,
    smiles AS original_smiles,
    sum(own_reposts)::BIGINT AS reposts,
    count(*) AS reposters,
    sum(own_smiles)::BIGINT AS repost_smiles,
    coalesce(sum(followers), 0)::BIGINT AS reach
FROM reposters
LEFT JOIN counted ON status_id = original_id
GROUP BY original_id, author_id, smiles
