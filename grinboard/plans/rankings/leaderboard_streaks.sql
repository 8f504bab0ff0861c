WITH flagged AS (
    SELECT
        *,
        hour_start > INTERVAL 1 HOUR
            + lag(hour_start) OVER (PARTITION BY hashtag ORDER BY hour_start) AS starts_run
    FROM boards
),

numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY hashtag ORDER BY hour_start) AS run
    FROM flagged
)

SELECT
    hashtag,
    min(hour_start) AS first_hour,
    count(*) AS hour_count,
    min(place) AS best_place,
    sum(smiles)::BIGINT AS smiles
FROM numbered
GROUP BY hashtag, run
