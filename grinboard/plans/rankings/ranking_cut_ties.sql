WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY hour_start ORDER BY count_smiles DESC, hashtag) AS place
    FROM (
        SELECT DISTINCT hour_start, hashtag, smiles AS count_smiles FROM mentions WHERE smiles > 0
    )
)
SELECT
    hour_start,
    count_smiles,
    count(*) AS tied,
    max(place) AS fair_top_n,
    count(*) FILTER (place <= 10) AS placed
FROM ranked
GROUP BY hour_start, count_smiles
HAVING min(place) <= 10 AND max(place) > 10
