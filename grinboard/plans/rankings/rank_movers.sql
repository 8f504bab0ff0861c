WITH previous AS (
    SELECT hour_start + INTERVAL 1 HOUR AS hour_start, hashtag, place AS previous_place FROM boards
)

SELECT
    hour_start,
    hashtag,
    place,
    previous_place,
    CASE
        WHEN previous_place IS NULL THEN 'new'
        WHEN place IS NULL THEN 'dropped'
        WHEN place < previous_place THEN 'up'
        WHEN place > previous_place THEN 'down'
        ELSE 'same'
    END AS movement
FROM boards
FULL JOIN previous USING (hour_start, hashtag)
WHERE hour_start IN (SELECT hour_start FROM boards)
