WITH grains AS (
    SELECT 'hashtag' AS grain, created_at::DATE AS created_day, lang, hashtag, author_id, smiles
    FROM uses
    UNION ALL SELECT 'lang', created_at::DATE, lang, NULL, author_id, smiles FROM counted
    UNION ALL SELECT 'day', created_at::DATE, NULL, NULL, author_id, smiles FROM counted
    UNION ALL SELECT 'total', NULL, NULL, NULL, author_id, smiles FROM counted
)

SELECT
    grain,
    created_day,
    lang,
    hashtag,
    count(*) AS statuses,
    count(*) FILTER (smiles > 0) AS smiling,
    sum(smiles)::BIGINT AS smiles,
    count(DISTINCT author_id) AS authors
FROM grains
GROUP BY grain, created_day, lang, hashtag
