SELECT
    lang,
    marker,
    count(*) AS statuses,
    sum(len(string_split(text, marker)) - 1)::BIGINT AS occurrences,
    count(*) FILTER (smiles + emoji = 0) AS overlooked,
    count(*) / min(lang_statuses) AS lang_share
FROM (SELECT *, count(*) OVER (PARTITION BY lang) AS lang_statuses FROM counted)
JOIN (SELECT DISTINCT marker FROM mood_markers WHERE marker <> '') ON contains(text, marker)
GROUP BY lang, marker
