WITH totals AS (
    SELECT
        created_at::DATE AS created_day,
        coalesce(nullif(lower(split_part(lang, '-', 1)), ''), 'und') AS lang_code,
        hashtag,
        sum(smiles + emoji)::BIGINT AS smiles,
        count(*) AS statuses
    FROM uses
    WHERE uses.smiles + emoji > 0
    GROUP BY ALL
)

SELECT
    created_day,
    lang_code,
    row_number() OVER (
        PARTITION BY created_day, lang_code ORDER BY smiles DESC, hashtag
    )::INT AS place,
    hashtag,
    smiles,
    statuses
FROM totals
QUALIFY place <= 10
