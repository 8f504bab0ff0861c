WITH RECURSIVE threads (root_id, orphaned, status_id, author_id, smiles, depth) AS (
    SELECT status_id, reply_to_id IS NOT NULL, status_id, author_id, smiles, 0::BIGINT
    FROM counted
    WHERE reply_to_id IS NULL OR reply_to_id NOT IN (SELECT status_id FROM counted)
    UNION ALL
    SELECT root_id, orphaned, reply.status_id, reply.author_id, reply.smiles, depth + 1
    FROM threads
    JOIN counted AS reply ON reply.reply_to_id = threads.status_id
)

SELECT
    root_id,
    orphaned,
    count(*) AS statuses,
    count(DISTINCT author_id) AS authors,
    max(depth) AS max_depth,
    sum(smiles)::BIGINT AS smiles
FROM threads
GROUP BY root_id, orphaned
HAVING count(*) >= 2
