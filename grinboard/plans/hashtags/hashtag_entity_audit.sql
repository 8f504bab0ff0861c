-- Cut each text into runs of word characters and "#". In a run, a hashtag follows a "#" that
-- stands at its start or after another "#".
WITH runs AS (
    SELECT status_id, unnest(regexp_extract_all(text, '[\pL\pM\p{Nd}_#]+')) AS run FROM counted
),

candidates AS (
    SELECT status_id, unnest(regexp_extract_all('#' || run, '##([^#]+)', 1)) AS hashtag FROM runs
),

sides AS (
    SELECT status_id, hashtag, 'text' AS side FROM candidates WHERE regexp_matches(hashtag, '\pL')
    UNION
    SELECT status_id, hashtag, 'entities' FROM uses
)

SELECT status_id, hashtag, min(side) AS found_in
FROM sides
GROUP BY status_id, hashtag
HAVING count(*) = 1
