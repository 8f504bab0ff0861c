WITH peaks AS (
    SELECT hashtag, hour_start AS peak_hour, count(*) AS peak_statuses
    FROM uses
    GROUP BY hashtag, hour_start
    QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY count(*) DESC, hour_start) = 1
)

SELECT
    hashtag,
    min(created_at) AS first_at,
    max(created_at) AS last_at,
    count(DISTINCT hour_start) AS active_hours,
    peak_hour,
    peak_statuses,
    coalesce(sum(smiles) FILTER (hour_start < peak_hour), 0)::BIGINT AS smiles_before,
    coalesce(sum(smiles) FILTER (hour_start = peak_hour), 0)::BIGINT AS smiles_during,
    coalesce(sum(smiles) FILTER (hour_start > peak_hour), 0)::BIGINT AS smiles_after
FROM uses
JOIN peaks USING (hashtag)
GROUP BY hashtag, peak_hour, peak_statuses
