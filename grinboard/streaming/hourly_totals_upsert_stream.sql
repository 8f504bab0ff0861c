SELECT
    hour_start,
    hashtag,
    count(*) AS statuses,
    count(*) FILTER (smiles > 0) AS smiling,
    sum(smiles)::BIGINT AS smiles,
    max(smiles) AS peak_smiles,
    max(arrived_at) AS updated_at
FROM uses
GROUP BY hour_start, hashtag
