WITH emoji_boards AS (
    SELECT
        hour_start,
        hashtag,
        row_number() OVER (PARTITION BY hour_start ORDER BY sum(emoji) DESC, hashtag) AS emoji_place
    FROM uses
    WHERE emoji > 0
    GROUP BY hour_start, hashtag
    QUALIFY emoji_place <= 10
)

SELECT
    hour_start,
    min(hashtag) FILTER (place = 1) AS emoticon_leader,
    min(hashtag) FILTER (emoji_place = 1) AS emoji_leader,
    count(place + emoji_place) AS on_both,
    on_both / count(*) AS agreement
FROM boards
FULL JOIN emoji_boards USING (hour_start, hashtag)
GROUP BY hour_start
