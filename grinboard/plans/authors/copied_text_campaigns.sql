WITH posts AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY text ORDER BY epoch_us(created_at)
            RANGE BETWEEN CURRENT ROW AND 599_999_999 FOLLOWING
        ) AS in_span
    FROM counted
    WHERE repost_of_id IS NULL AND smiles > 0 AND list_count(hashtags) > 0
)

SELECT
    min(status_id) AS first_status_id,
    text,
    count(*) AS statuses,
    count(DISTINCT author_id) AS authors,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    max(in_span) AS peak_statuses,
    list_sort(list_distinct(flatten(list(hashtags)))) AS hashtags
FROM posts
GROUP BY text
HAVING authors >= 3
