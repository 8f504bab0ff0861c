WITH hours AS (
    SELECT hour_start, hashtag, count(*) AS smiling FROM uses WHERE smiles > 0 GROUP BY ALL
),

compared AS (
    SELECT own.*, coalesce(sum(earlier.smiling), 0)::BIGINT AS prior_smiling
    FROM hours AS own
    LEFT JOIN hours AS earlier
        ON earlier.hashtag = own.hashtag
        AND earlier.hour_start < own.hour_start
        AND earlier.hour_start >= own.hour_start - INTERVAL 24 HOURS
    GROUP BY ALL
)

SELECT *, (smiling - prior_smiling / 24) / sqrt(prior_smiling / 24 + 1) AS score
FROM compared
WHERE smiling >= 2 AND smiling * 24 >= prior_smiling * 4
