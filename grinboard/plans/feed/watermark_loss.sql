WITH judged AS (
    SELECT *, arrived_at > created_at + to_seconds(wait_seconds) AS late
    FROM counted, unnest([0, 10, 60, 600, 3600, 21600]) AS waits (wait_seconds)
)

SELECT
    arrived_at::DATE AS arrival_day,
    wait_seconds,
    count(*) AS statuses,
    count(*) FILTER (late) AS late_statuses,
    coalesce(sum(smiles) FILTER (late), 0)::BIGINT AS late_smiles,
    late_statuses / count(*) AS late_share
FROM judged
GROUP BY arrival_day, wait_seconds
