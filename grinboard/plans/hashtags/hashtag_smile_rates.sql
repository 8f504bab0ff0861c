WITH tallies AS (
    SELECT hashtag, count(*) AS n, count(*) FILTER (smiles > 0) AS smiling, 1.96::DOUBLE AS z
    FROM uses
    GROUP BY hashtag
)

SELECT
    hashtag,
    n AS statuses,
    smiling,
    smiling / n AS rate,
    CASE
        WHEN smiling = 0 THEN 0
        ELSE (rate + z * z / (2 * n) - z * sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)))
            / (1 + z * z / n)
    END AS lower_bound
FROM tallies
