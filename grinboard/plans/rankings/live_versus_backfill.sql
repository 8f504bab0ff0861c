WITH smiling AS (
    SELECT * FROM mentions WHERE smiles > 0 AND hashtag IS NOT NULL
),

pairs AS (
    SELECT 'backfill' AS list, hour_start, hashtag, smiles FROM smiling
    UNION
    SELECT 'live', hour_start, hashtag, smiles FROM smiling
    WHERE created_at >= date_trunc('hour', arrived_at)
),

placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY list, hour_start ORDER BY smiles DESC, hashtag) AS place
    FROM pairs
    QUALIFY place <= 10
)

SELECT
    hour_start,
    hashtag,
    smiles AS count_smiles,
    min(place::INT) FILTER (list = 'live') AS live_place,
    min(place::INT) FILTER (list = 'backfill') AS backfill_place
FROM placed
GROUP BY ALL
HAVING live_place IS DISTINCT FROM backfill_place
