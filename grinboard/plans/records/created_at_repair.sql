WITH spellings AS (
    SELECT created_at, count(*) AS row_count, trim(created_at, ' ') AS bare
    FROM messages
    WHERE created_at IS NOT NULL
    GROUP BY created_at
),

shaped AS (
    SELECT
        *,
        CASE
            WHEN NOT regexp_matches(bare, '[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN NULL
            WHEN regexp_full_match(
                bare,
                '\d{4}-\d\d-\d\dT[\d:]{8}(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))'
            ) THEN 'iso'
            WHEN regexp_full_match(
                bare, '([A-Z][a-z]{2} ){2}\d\d [\d:]{8} [+-]((0\d|1[0-7])[0-5]\d|1800) \d{4}'
            ) THEN 'feed'
            WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d [\d:]{8}') THEN 'plain'
        END AS shape,
        make_timestamp(epoch_us(CASE shape
            WHEN 'iso' THEN try_cast(bare AS TIMESTAMPTZ)
            WHEN 'feed' THEN try_strptime(bare, '%a %b %d %H:%M:%S %z %Y')
            WHEN 'plain' THEN try_cast(bare || 'Z' AS TIMESTAMPTZ)
        END)) AS created_ts
    FROM spellings
)

SELECT
    created_at,
    row_count,
    CASE WHEN created_ts IS NULL THEN 'unreadable' ELSE shape END AS form,
    created_ts,
    strftime(created_ts, '%Y-%m-%d %H:00:00') AS hour_ts,
    strftime(created_ts, '%Y-%m-%d %H') AS hour_text
FROM shaped
