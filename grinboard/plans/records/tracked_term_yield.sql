WITH matches AS (
    SELECT
        job_id,
        term,
        status_id,
        smiles,
        count(*) OVER (PARTITION BY job_id, status_id) = 1 AS is_sole
    FROM (SELECT DISTINCT job_id, term FROM track_terms WHERE term <> '')
    LEFT JOIN counted ON contains(text, term)
)
SELECT
    job_id,
    term,
    count(status_id) AS statuses,
    coalesce(sum(smiles), 0)::BIGINT AS smiles,
    count(status_id) FILTER (is_sole) AS sole_statuses,
    coalesce(sum(smiles) FILTER (is_sole), 0)::BIGINT AS sole_smiles
FROM matches
GROUP BY job_id, term
