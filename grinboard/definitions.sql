-- Definitions that the statements share. All times are UTC, without a zone.
WITH deliveries AS (
    SELECT
        * REPLACE (
            make_timestamp(epoch_us(arrived_at)) AS arrived_at,
            make_timestamp(epoch_us(created_at)) AS created_at
        ),
        date_trunc('hour', make_timestamp(epoch_us(created_at))) AS hour_start,
        [entity.text FOR entity IN entities.hashtags] AS hashtags,
        coalesce(len(string_split(text, ':)')) - 1, 0) AS smiles,
        coalesce(len(regexp_extract_all(text, '[😀😅😆😇😎🙂🛁]')), 0) AS emoji
    FROM statuses
),

-- Every hashtag entity of every delivery, repeats and nulls included.
mentions AS (
    SELECT deliveries.*, unnest(hashtags) AS hashtag FROM deliveries
),

-- The mentions that the sliding ranking looks at, with their key.
keyed_mentions AS (
    SELECT *, strftime(created_at, '%Y-%m-%d %H') || ', ' || hashtag AS hour_hashtag
    FROM mentions
    WHERE lang = 'en' AND emoji > 0 AND hashtag IS NOT NULL
),

-- Each status once, by its first delivery.
counted AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY arrived_at) = 1
),

-- Each status once for each of its different hashtags.
uses AS (
    SELECT counted.*, unnest(list_distinct(hashtags)) AS hashtag FROM counted
),

boards AS (
    SELECT
        hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY sum(smiles) DESC, hashtag)::INT AS place,
        hashtag,
        sum(smiles)::BIGINT AS smiles
    FROM uses
    WHERE uses.smiles > 0
    GROUP BY hour_start, hashtag
    QUALIFY place <= 10
),

dated_messages AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
        CASE
            WHEN regexp_full_match(
                created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3}|\.\d{6})?Z'
            ) THEN try_cast(created_at AS TIMESTAMP)
        END AS created_ts,
        coalesce(len(string_split(text, ':)')) - 1, 0) AS smiles,
        coalesce(len(regexp_extract_all(text, '[😀😅😆😇😎🙂🛁]')), 0) AS emoji
    FROM messages
),

-- The fields of each feed line that have the JSON type they should.
feed_fields AS (
    SELECT
        line_id,
        connection_id,
        make_timestamp(epoch_us(received_at)) AS received_at,
        payload,
        CASE WHEN json_type(body, '$.id') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.id' AS BIGINT) END AS id,
        CASE WHEN json_type(body, '$.delete.status.id') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.delete.status.id' AS BIGINT) END AS deleted_id,
        CASE WHEN json_type(body, '$.limit.track') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.limit.track' AS BIGINT) END AS withheld,
        CASE
            WHEN regexp_full_match(
                body ->> '$.created_at',
                '[A-Z][a-z]{2} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}'
            ) THEN make_timestamp(
                epoch_us(try_strptime(body ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y'))
            )
        END AS created_at,
        CASE WHEN json_type(body, '$.text') = 'VARCHAR' THEN body ->> '$.text' END AS text,
        CASE WHEN json_type(body, '$.lang') = 'VARCHAR' THEN body ->> '$.lang' END AS lang,
        CASE WHEN json_type(body, '$.entities.hashtags') = 'ARRAY' THEN [
            CASE WHEN json_type(entity, '$.text') = 'VARCHAR' THEN entity ->> '$.text' END
            FOR entity IN json_extract(body, '$.entities.hashtags[*]')
        ] END AS hashtags
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_lines)
)
