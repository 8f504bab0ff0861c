WITH batched AS (
    SELECT *, make_timestamp((epoch_us(arrived_at) // 200_000_000 + 1) * 200_000_000) AS batch_end
    FROM mentions
),

pairs AS (
    SELECT DISTINCT batch_end, hour_start::VARCHAR AS hour_ts, hashtag, smiles AS count_smiles
    FROM batched
    WHERE smiles > 0 AND created_at >= batch_end - INTERVAL 1 HOUR
)

SELECT
    batch_end,
    hour_ts,
    row_number() OVER (
        PARTITION BY batch_end, hour_ts ORDER BY count_smiles DESC, hashtag NULLS LAST
    )::INT AS place,
    hashtag,
    count_smiles
FROM pairs
QUALIFY place <= 10
