WITH scores AS (
    SELECT
        marker_set,
        created_at::DATE AS created_day,
        hashtag,
        sum(weight * (len(string_split(text, marker)) - 1))::BIGINT AS score,
        count(DISTINCT status_id) AS statuses
    FROM uses
    JOIN mood_markers ON marker <> '' AND contains(text, marker)
    GROUP BY ALL
)

SELECT
    marker_set,
    created_day,
    row_number() OVER (
        PARTITION BY marker_set, created_day ORDER BY score DESC, hashtag
    )::INT AS place,
    hashtag,
    score,
    statuses
FROM scores
QUALIFY place <= 10
