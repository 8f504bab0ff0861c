WITH jobs AS (
    SELECT
        job_id,
        try_cast(coalesce(top_n, '10') AS BIGINT) AS list_length,
        try_cast(coalesce(trigger_seconds, '10') AS BIGINT) AS trigger_length,
        try_cast(coalesce(window_seconds, '600') AS BIGINT) * 1_000_000 AS span,
        try_cast(coalesce(slide_seconds, trigger_seconds, '10') AS BIGINT) * 1_000_000 AS slide,
        try_cast(watermark_seconds AS BIGINT) * 1_000_000 AS wait
    FROM job_settings
    WHERE job_kind = 'window'
        AND list_bool_and([
            regexp_full_match(coalesce(typed, '1'), '[0-9]{1,5}')
            FOR typed IN [top_n, trigger_seconds, window_seconds, slide_seconds, watermark_seconds]
        ])
        AND least(list_length, trigger_length, span, slide) > 0
        AND span % slide = 0
),

seen AS (
    SELECT jobs.*, keyed_mentions.*, unnest(generate_series(1, span // slide)) AS step
    FROM jobs
    JOIN track_terms USING (job_id)
    JOIN keyed_mentions ON term <> '' AND contains(text, term)
    WHERE wait IS NULL OR epoch_us(arrived_at) - epoch_us(created_at) <= wait
),

firsts AS (
    SELECT
        job_id,
        list_length,
        make_timestamp((epoch_us(arrived_at) // slide + step) * slide) AS window_end,
        hour_hashtag,
        first(emoji ORDER BY arrived_at, status_id) AS count_smiles
    FROM seen
    GROUP BY ALL
)

SELECT
    job_id,
    window_end,
    row_number() OVER (
        PARTITION BY job_id, window_end ORDER BY count_smiles DESC, hour_hashtag
    )::INT AS place,
    hour_hashtag,
    count_smiles
FROM firsts
QUALIFY place <= list_length
