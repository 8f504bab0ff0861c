WITH RECURSIVE authors AS (
    SELECT author_id, sum(smiles)::BIGINT AS smiles, count(*) OVER () AS n
    FROM counted
    GROUP BY author_id
),

links AS (
    SELECT source, author_id AS target, 1 / count(*) OVER (PARTITION BY source) AS part
    FROM (SELECT author_id AS source, unnest([reply_to_id, repost_of_id]) AS status_id FROM counted)
    JOIN counted USING (status_id)
    WHERE source <> author_id
),

ranks (step, author_id, n, influence) AS (
    SELECT 0, author_id, n, 1 / n FROM authors
    UNION ALL
    SELECT
        step + 1,
        author_id,
        n,
        0.15 / n + 0.85 * coalesce(received, 0) + 0.85 / n * (
            SELECT coalesce(sum(influence), 0)
            FROM ranks
            WHERE author_id NOT IN (SELECT source FROM links)
        )
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(influence * part) AS received
        FROM links
        JOIN ranks ON source = author_id
        GROUP BY target
    ) ON target = author_id
    WHERE step < 20
)

SELECT author_id, influence, smiles FROM ranks JOIN authors USING (author_id) WHERE step = 20
