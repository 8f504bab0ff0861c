WITH jobs AS (
    SELECT
        job_id,
        try_cast(coalesce(top_n, '10') AS BIGINT) AS list_length,
        try_cast(coalesce(trigger_seconds, '10') AS BIGINT) * 1_000_000 AS span
    FROM job_settings
    WHERE job_kind = 'hourly'
        AND regexp_full_match(coalesce(top_n, '1'), '[0-9]{1,5}')
        AND regexp_full_match(coalesce(trigger_seconds, '1'), '[0-9]{1,5}')
        AND least(list_length, span) > 0
),

pairs AS (
    SELECT DISTINCT
        job_id,
        list_length,
        make_timestamp((epoch_us(arrived_at) // span + 1) * span) AS batch_end,
        hour_start::VARCHAR AS hour_ts,
        hashtag,
        smiles AS count_smiles
    FROM jobs
    JOIN track_terms USING (job_id)
    JOIN mentions ON term <> '' AND contains(text, term)
    WHERE smiles > 0 AND created_at >= batch_end - INTERVAL 1 HOUR
)

SELECT
    job_id,
    batch_end,
    hour_ts,
    row_number() OVER (
        PARTITION BY job_id, batch_end, hour_ts ORDER BY count_smiles DESC, hashtag NULLS LAST
    )::INT AS place,
    hashtag,
    count_smiles
FROM pairs
QUALIFY place <= list_length
