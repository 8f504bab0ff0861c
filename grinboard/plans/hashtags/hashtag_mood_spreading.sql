WITH RECURSIVE neighbours AS (
    SELECT own.hashtag, other.hashtag AS neighbour, count(*) AS weight
    FROM uses AS own
    JOIN uses AS other ON own.status_id = other.status_id AND own.hashtag <> other.hashtag
    GROUP BY ALL
),

moods (step, hashtag, statuses, smiling, mood) AS (
    SELECT 0, hashtag, count(*), count(*) FILTER (smiles > 0), avg((smiles > 0)::INT)
    FROM uses
    GROUP BY hashtag
    UNION ALL
    SELECT
        own.step + 1,
        own.hashtag,
        own.statuses,
        own.smiling,
        coalesce(
            (own.smiling + 5 * sum(weight * other.mood) / sum(weight)) / (own.statuses + 5),
            own.mood
        )
    FROM moods AS own
    LEFT JOIN neighbours USING (hashtag)
    LEFT JOIN moods AS other ON other.hashtag = neighbour
    WHERE own.step < 10
    GROUP BY own.step, own.hashtag, own.statuses, own.smiling, own.mood
)

SELECT hashtag, statuses, smiling, mood FROM moods WHERE step = 10
