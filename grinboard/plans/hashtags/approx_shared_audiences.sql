WITH audiences AS (
    SELECT hashtag, author_id, count(*) OVER (PARTITION BY hashtag) AS authors
    FROM (SELECT DISTINCT hashtag, author_id FROM mentions WHERE hashtag IS NOT NULL)
    QUALIFY authors >= 3
)

SELECT
    a.hashtag AS hashtag_a,
    b.hashtag AS hashtag_b,
    count(*) AS shared_authors,
    count(*) / (a.authors + b.authors - count(*)) AS similarity
FROM audiences AS a
JOIN audiences AS b ON a.author_id = b.author_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, a.authors, b.hashtag, b.authors
HAVING similarity >= 0.5
