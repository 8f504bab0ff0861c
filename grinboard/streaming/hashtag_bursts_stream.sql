WITH flagged AS (
    SELECT
        *,
        arrived_at > INTERVAL 600 SECONDS
            + lag(arrived_at) OVER (PARTITION BY hashtag ORDER BY arrived_at) AS starts_burst
    FROM uses
    WHERE smiles > 0
),

numbered AS (
    SELECT
        *, count(*) FILTER (starts_burst) OVER (PARTITION BY hashtag ORDER BY arrived_at) AS burst
    FROM flagged
)

SELECT
    hashtag,
    min(arrived_at) AS first_at,
    max(arrived_at) AS last_at,
    count(*) AS statuses,
    sum(smiles)::BIGINT AS smiles,
    max(smiles) AS peak_smiles
FROM numbered
GROUP BY hashtag, burst
HAVING count(*) >= 2
