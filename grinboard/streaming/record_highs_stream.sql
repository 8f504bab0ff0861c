SELECT
    hashtag,
    status_id,
    arrived_at,
    smiles,
    coalesce(max(smiles) OVER earlier, 0) AS previous_record
FROM uses
WINDOW earlier AS (
    PARTITION BY hashtag ORDER BY arrived_at, status_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY smiles > previous_record
