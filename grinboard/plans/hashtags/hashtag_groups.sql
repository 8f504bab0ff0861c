WITH RECURSIVE carried AS (
    SELECT status_id, hashtag, count(*) OVER (PARTITION BY hashtag) AS usage FROM uses
),

links AS (
    SELECT own.hashtag, other.hashtag AS linked
    FROM carried AS own
    JOIN carried AS other ON own.status_id = other.status_id AND own.hashtag <> other.hashtag
    GROUP BY own.hashtag, own.usage, other.hashtag, other.usage
    HAVING count(*) >= 2 AND count(*) * 10 >= own.usage + other.usage - count(*)
),

reachable (hashtag, reached) AS (
    SELECT hashtag, hashtag FROM links
    UNION
    SELECT reachable.hashtag, linked FROM reachable JOIN links ON reached = links.hashtag
),

members AS (
    SELECT hashtag, min(reached) AS group_tag FROM reachable GROUP BY hashtag
),

totals AS (
    SELECT group_tag, sum(smiles)::BIGINT AS group_smiles
    FROM (SELECT DISTINCT group_tag, status_id, smiles FROM members JOIN uses USING (hashtag))
    GROUP BY group_tag
)

SELECT hashtag, group_tag, count(*) OVER (PARTITION BY group_tag) AS group_size, group_smiles
FROM members
JOIN totals USING (group_tag)
