WITH totals AS (
    SELECT
        time_zone,
        timezone(time_zone, timezone('UTC', created_at))::DATE AS local_day,
        hashtag,
        sum(smiles)::BIGINT AS smiles
    FROM uses, unnest(['America/New_York', 'Asia/Kolkata', 'Europe/Berlin']) AS zones (time_zone)
    WHERE uses.smiles > 0
    GROUP BY ALL
)

SELECT
    time_zone,
    local_day,
    row_number() OVER (
        PARTITION BY time_zone, local_day ORDER BY smiles DESC, hashtag
    )::INT AS place,
    hashtag,
    smiles
FROM totals
QUALIFY place <= 10
